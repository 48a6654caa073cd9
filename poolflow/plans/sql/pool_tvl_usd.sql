-- uses: eth_contracts, settings
SELECT *, 2 * eth_reserve * eth_price_usd AS tvl_usd
FROM (
    SELECT pool_address, eth_reserve,
           coalesce((
               SELECT CASE WHEN eth_is_token0 THEN price ELSE 1 / price END
               FROM eth_contracts JOIN settings ON pool_address = price_pool
               WHERE token0 IS NOT NULL AND token1 IS NOT NULL
           ), 2500) AS eth_price_usd
    FROM eth_contracts
    WHERE protocol IN ('v3', 'v2') AND eth_reserve IS NOT NULL
)
