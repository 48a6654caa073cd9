-- uses: decoded_swaps
SELECT *, lag(close_price) OVER (PARTITION BY pool_address ORDER BY metric_date) AS previous_close
FROM (
    SELECT pool_address, metric_date, count(*) AS swap_count,
           first(price ORDER BY block_number, log_index, tx_hash) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY block_number, log_index, tx_hash) AS close_price,
           sum(amount) AS token0_volume,
           sum(price * amount) / nullif(sum(amount), 0) AS weighted_price
    FROM (
        SELECT s.*, abs(amount0::DOUBLE) / pow(10, coalesce(t0.decimals, 18)) AS amount,
               pow(sqrt_price_x96::DOUBLE / pow(2, 96), 2)
                   * pow(10, coalesce(t0.decimals, 18) - coalesce(t1.decimals, 18)) AS price
        FROM decoded_swaps s
        JOIN pool_contracts USING (pool_address)
        LEFT JOIN token_contracts t0 ON t0.token_address = lower(token0)
        LEFT JOIN token_contracts t1 ON t1.token_address = lower(token1)
        WHERE metric_date IS NOT NULL AND sqrt_price_x96 <> '0'
            AND token0 IS NOT NULL AND token1 IS NOT NULL
    )
    GROUP BY ALL
)
