-- uses: swaps
SELECT pool_address, metric_date, count(*) AS tx_count,
       len(list_distinct(list(sender) || list(recipient))) AS unique_users
FROM swaps
WHERE metric_date IS NOT NULL
GROUP BY ALL
