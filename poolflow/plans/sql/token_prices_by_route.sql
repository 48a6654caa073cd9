-- uses: settings
WITH RECURSIVE steps AS (
    SELECT pool_address, liquidity::BIGNUM AS depth,
           unnest([lower(token0), lower(token1)]) AS known,
           unnest([lower(token1), lower(token0)]) AS priced,
           pow(slot0.sqrt_price_x96::DOUBLE / pow(2, 96), unnest([-2, 2])) AS factor
    FROM pool_contracts
    WHERE protocol = 'v3' AND lower(token0) <> lower(token1) AND liquidity::DOUBLE > 0
      AND slot0.sqrt_price_x96::DOUBLE > 0
), reached(token, hops, via_pool, worth) USING KEY (token) AS (
    SELECT weth, 0, NULL::VARCHAR, 1e-18::DOUBLE FROM settings
    UNION ALL
    SELECT priced, hops + 1, pool_address, worth * factor
    FROM reached JOIN steps ON known = token
    WHERE priced NOT IN (SELECT token FROM recurring.reached)
    QUALIFY row_number() OVER (PARTITION BY priced ORDER BY depth DESC, pool_address) = 1
)
SELECT token, hops, via_pool, worth * pow(10, coalesce(decimals, 18)) AS price_eth
FROM reached LEFT JOIN token_contracts ON token_address = token
