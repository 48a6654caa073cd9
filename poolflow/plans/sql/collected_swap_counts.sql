SELECT 'date' AS section, swap_date::VARCHAR AS label, count(*) AS tx_count
FROM swap_files
WHERE swap_date IS NOT NULL
GROUP BY ALL
UNION ALL (
    SELECT 'pool', coalesce(pool_name, pool_address) AS label, count(*) AS tx_count
    FROM swap_files LEFT JOIN pool_info USING (pool_address)
    WHERE pool_address IS NOT NULL
    GROUP BY ALL
    ORDER BY tx_count DESC, label
    LIMIT 5
)
