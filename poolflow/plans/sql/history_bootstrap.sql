-- uses: swaps, head, blocks, classified
SELECT pool_address, metric_date, tx_count, unique_users, fee, pool_type,
       avg(tx_count) OVER (history ROWS 6 PRECEDING) AS tx_count_7d_avg,
       (sum(tx_count) OVER history)::BIGINT AS tx_count_cumulative,
       lead(tx_count, 7) OVER history AS target_tx_7d_ahead
FROM (
    SELECT pool_address, b.block_date AS metric_date, count(*) AS tx_count,
           len(list_distinct(list(sender) || list(recipient))) AS unique_users
    FROM (
        SELECT *, block_number - (block_number - head_block + 216000) % 1000 AS batch_start,
               (batch_start + least(batch_start + 999, head_block)) // 2 AS middle
        FROM swaps JOIN head ON block_number BETWEEN head_block - 216000 AND head_block
    ) s
    ASOF JOIN blocks b ON s.middle >= b.block_number
    GROUP BY ALL
)
JOIN classified USING (pool_address)
WINDOW history AS (PARTITION BY pool_address ORDER BY metric_date)
