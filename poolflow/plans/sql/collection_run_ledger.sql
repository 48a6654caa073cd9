-- uses: swaps, classified
SELECT metric_date AS run_date, min(block_number) AS start_block, max(block_number) AS end_block,
       count(*) AS transactions_collected, count(DISTINCT pool_address) AS pools_active,
       count(DISTINCT pool_address) FILTER (NOT is_stored AND resolvable AND is_first_day)
           AS pools_new,
       count(DISTINCT pool_address) FILTER (NOT is_stored AND NOT resolvable) AS pools_skipped,
       transactions_collected / pools_active AS avg_tx_per_pool, 'completed' AS status
FROM (
    SELECT *, pool_address IN (SELECT pool_address FROM pools) AS is_stored,
           pool_address IN (SELECT pool_address FROM classified) AS resolvable,
           metric_date = min(metric_date) OVER (PARTITION BY pool_address) AS is_first_day
    FROM swaps
    WHERE metric_date IS NOT NULL
)
GROUP BY metric_date
