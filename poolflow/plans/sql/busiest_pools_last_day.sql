-- uses: logs, head
SELECT (row_number() OVER (ORDER BY count(*) DESC, pool_address))::INT AS place, pool_address,
       count(*) AS tx_count, (sum(count(*)) OVER ())::BIGINT AS total_swaps,
       count(*) OVER () AS active_pools, round(avg(count(*)) OVER ())::BIGINT AS avg_tx_per_pool
FROM logs JOIN head ON block_number BETWEEN head_block - 7200 AND head_block
WHERE event = 'v3_swap'
GROUP BY pool_address
QUALIFY place <= 5
