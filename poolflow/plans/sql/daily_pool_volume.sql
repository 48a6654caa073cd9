-- uses: decoded_swaps
SELECT pool_address, metric_date, count(*) AS tx_count,
       sum(ltrim(amount0, '-')::BIGNUM)::VARCHAR AS volume_token0,
       sum(ltrim(amount1, '-')::BIGNUM)::VARCHAR AS volume_token1
FROM decoded_swaps
WHERE metric_date IS NOT NULL
GROUP BY ALL
