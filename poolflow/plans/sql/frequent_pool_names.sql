-- uses: pool_days
SELECT (row_number() OVER (ORDER BY pool_days DESC, pool_name))::INT AS place, *
FROM (
    SELECT coalesce(pool_name, 'Unknown Pool') AS pool_name, count(*) AS pool_days,
           avg(tx_count) AS avg_daily_tx
    FROM pool_days LEFT JOIN pool_info USING (pool_address)
    GROUP BY ALL
)
QUALIFY place <= 10
