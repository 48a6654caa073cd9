-- Deviations come from integer sums, as the built-in ones lose digits on large counts.
SELECT pool_address, metric_date, tx_count::BIGINT AS tx_count,
       unique_users::BIGINT AS unique_users,
       avg(tx_count) OVER last7 AS tx_count_7d_avg,
       avg(tx_count) OVER (history ROWS 2 PRECEDING) AS tx_count_3d_avg,
       count(*) OVER last7 AS week_rows, sum(tx_count) OVER last7 AS week_sum,
       week_rows * sum(tx_count::HUGEINT * tx_count) OVER last7 - week_sum * week_sum AS spread,
       sqrt(spread / nullif(week_rows * (week_rows - 1), 0)) AS tx_count_7d_std,
       (sum(tx_count) OVER history)::BIGINT AS tx_count_cumulative,
       (row_number() OVER history)::INT AS day_number,
       (lag(tx_count) OVER history)::BIGINT AS prev_tx_count,
       coalesce((tx_count - prev_tx_count) / nullif(prev_tx_count, 0), 0) AS tx_growth_rate,
       row_number() OVER (PARTITION BY pool_address ORDER BY metric_date DESC) AS recency
FROM daily_metrics
WINDOW history AS (PARTITION BY pool_address ORDER BY metric_date),
       last7 AS (PARTITION BY pool_address ORDER BY metric_date ROWS 6 PRECEDING)
