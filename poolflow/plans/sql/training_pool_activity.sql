-- uses: pool_days
SELECT (row_number() OVER (ORDER BY total_tx DESC, pool_name))::INT AS place, *
FROM (
    SELECT coalesce(pool_name, 'Unknown Pool') AS pool_name, count(*) AS pool_days,
           avg(tx_count) AS avg_tx, sum(tx_count)::BIGINT AS total_tx
    FROM pool_days LEFT JOIN pool_info USING (pool_address)
    WHERE split = 'train'
    GROUP BY ALL
)
QUALIFY place <= 5
