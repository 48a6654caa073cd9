-- uses: panel
SELECT pool_address, metric_date, dense_rank() OVER (ORDER BY pool_address) - 1 AS contract,
       (metric_date - DATE '0001-01-01' + 1)::INT AS date_ordinal, tx_count,
       fee_tier / 1000000 AS fee_percentage,
       (sum(tx_count) OVER history)::BIGINT AS tx_count_cumulative,
       (row_number() OVER history)::INT AS day_number, x AS tx_transform, growth_rate,
       lag(growth_rate, 1) OVER history AS lag_1, lag(growth_rate, 2) OVER history AS lag_2,
       lag(growth_rate, 3) OVER history AS lag_3, lag(growth_rate, 4) OVER history AS lag_4,
       lag(growth_rate, 5) OVER history AS lag_5, lag(growth_rate, 6) OVER history AS lag_6,
       lag(growth_rate, 7) OVER history AS lag_7,
       avg(growth_rate) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3d,
       avg(growth_rate) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_mean_5d,
       avg(growth_rate) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7d,
       avg(growth_rate) OVER (history ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14d
FROM (
    SELECT *, x - lag(x) OVER (PARTITION BY pool_address ORDER BY metric_date) AS growth_rate
    FROM panel
)
LEFT JOIN pools USING (pool_address)
WINDOW history AS (PARTITION BY pool_address ORDER BY metric_date)
