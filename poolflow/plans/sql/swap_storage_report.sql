WITH months AS (
    SELECT strftime(block_time, '%Y-%m-01') AS partition_name, count(*) AS written,
           count(*) FILTER (block_time >= newest - INTERVAL (90 * 24) HOURS) AS kept
    FROM stored_swaps, (SELECT max(block_time) AS newest FROM stored_swaps)
    GROUP BY ALL
)
SELECT 'swaps' AS table_name, partition_name, 'live' AS state, kept AS row_count
FROM months
WHERE kept > 0
UNION ALL
SELECT 'swaps', partition_name, 'dead', written
FROM months
WHERE kept < written
