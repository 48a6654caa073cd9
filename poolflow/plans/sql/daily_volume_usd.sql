-- uses: decoded_swaps, settings
SELECT pool_address, metric_date, count(*) AS swap_count, sum(eth) AS volume_eth,
       sum(eth * coalesce(eth_price, 2500)) AS volume_usd
FROM (
    SELECT *, last_value(quote IGNORE NULLS) OVER (ORDER BY block_number, log_index, tx_hash)
               AS eth_price
    FROM (
        SELECT s.*,
               abs((CASE (SELECT weth FROM settings)
                   WHEN lower(token0) THEN amount0 WHEN lower(token1) THEN amount1
               END)::DOUBLE) / 1e18 AS eth,
               pow(sqrt_price_x96::DOUBLE / pow(2, 96), 2)
                   * pow(10, coalesce(t0.decimals, 18) - coalesce(t1.decimals, 18)) AS p,
               CASE WHEN pool_address <> (SELECT price_pool FROM settings) OR sqrt_price_x96 = '0'
                         OR token0 IS NULL OR token1 IS NULL THEN NULL
                    WHEN lower(token0) = (SELECT weth FROM settings) THEN p
                    ELSE 1 / p
               END AS quote
        FROM decoded_swaps s
        JOIN pool_contracts USING (pool_address)
        LEFT JOIN token_contracts t0 ON t0.token_address = lower(token0)
        LEFT JOIN token_contracts t1 ON t1.token_address = lower(token1)
    )
)
WHERE eth IS NOT NULL AND metric_date IS NOT NULL
GROUP BY ALL
