-- uses: pool_days
SELECT coalesce(split, 'full') AS dataset, count(*) AS pool_days,
       count(DISTINCT pool_address) AS pool_count, count(DISTINCT swap_date) AS day_count,
       min(swap_date) AS first_date, max(swap_date) AS last_date, avg(tx_count) AS mean_tx,
       median(tx_count) AS median_tx
FROM pool_days
GROUP BY ROLLUP (split)
HAVING count(*) > 0
