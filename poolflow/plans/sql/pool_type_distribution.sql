SELECT pool_type, count(DISTINCT pool_address) AS pool_count,
       100 * pool_count / sum(pool_count) OVER () AS pool_percent, count(metric_date) AS pool_days,
       100 * pool_days / nullif(sum(pool_days) OVER (), 0) AS pool_day_percent
FROM pools LEFT JOIN daily_metrics USING (pool_address)
GROUP BY pool_type
