SELECT file_date,
       CASE WHEN count(file_name) = 0 THEN 'missing' WHEN file_date <= '2025-03-01' THEN 'covered'
            ELSE 'extra'
       END AS status,
       count(file_name) AS tx_count, count(DISTINCT pool_address) AS pool_count
FROM (SELECT DATE '2025-01-01' + range::INT AS file_date FROM range(365))
LEFT JOIN swap_files ON file_name = 'stablecoin_txs_' || file_date || '.csv'
GROUP BY file_date
HAVING file_date <= '2025-03-01' OR count(file_name) > 0
