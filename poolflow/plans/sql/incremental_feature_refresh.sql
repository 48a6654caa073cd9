-- uses: log_metrics
SELECT pool_address, metric_date, n AS tx_count,
       avg(n) OVER (history ROWS 6 PRECEDING) AS tx_count_7d_avg,
       coalesce(list_stddev_samp(list_transform(
           list(n) OVER (history ROWS 6 PRECEDING), lambda m: m - n)), 0) AS tx_count_7d_std,
       (sum(n) OVER history)::BIGINT AS tx_count_cumulative,
       (row_number() OVER history)::INT AS days_since_start,
       coalesce((n - lag(n) OVER history) / nullif(lag(n) OVER history, 0), 0) AS tx_growth_rate
FROM (
    SELECT pool_address, metric_date, coalesce(l.tx_count, s.tx_count) AS n,
           l.tx_count IS NOT NULL AS is_counted
    FROM daily_metrics s
    FULL JOIN (FROM log_metrics SEMI JOIN pools USING (pool_address)) l
        USING (pool_address, metric_date)
)
WINDOW history AS (PARTITION BY pool_address ORDER BY metric_date)
QUALIFY bool_or(is_counted) OVER history
