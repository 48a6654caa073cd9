-- uses: pool_days
WITH stats AS (
    SELECT *, avg(tx_count) OVER (history ROWS 2 PRECEDING) AS avg3,
           avg(tx_count) OVER (history ROWS 6 PRECEDING) AS avg7,
           coalesce(stddev_samp(tx_count) OVER (history ROWS 6 PRECEDING), 0) AS std7,
           (sum(tx_count) OVER history)::BIGINT AS cumulative,
           lag(tx_count) OVER history AS previous,
           max(days_since_start) OVER (PARTITION BY pool_address) AS last_day
    FROM pool_days
    WINDOW history AS (PARTITION BY pool_address ORDER BY swap_date)
)
SELECT s.pool_address, s.swap_date, s.tx_count, s.unique_users,
       coalesce(pool_name, 'Unknown Pool') AS pool_name,
       coalesce(symbol0, 'TOKEN0') AS token0_symbol, coalesce(symbol1, 'TOKEN1') AS token1_symbol,
       coalesce(fee, 500) AS fee, coalesce(fee, 500) / 1000000 AS fee_percentage,
       'stablecoin' AS pool_type, s.avg3 AS tx_count_3d_avg, s.avg7 AS tx_count_7d_avg,
       s.std7 AS tx_count_7d_std, s.cumulative AS tx_count_cumulative, s.days_since_start,
       s.days_since_start + 1 AS day_number,
       CASE WHEN s.previous > 0 THEN (s.tx_count - s.previous) / s.previous
            WHEN s.previous < s.tx_count THEN 'Infinity'::DOUBLE
            ELSE 0
       END AS tx_growth_rate,
       in3.tx_count AS target_tx_3d_ahead, in3.avg3 AS target_tx_3d_avg_ahead,
       in7.tx_count AS target_tx_7d_ahead, in7.avg7 AS target_tx_7d_avg_ahead
FROM stats s
LEFT JOIN pool_info i ON i.pool_address = s.pool_address
LEFT JOIN stats in3 ON in3.pool_address = s.pool_address AND in3.days_since_start >= 3
    AND in3.days_since_start = least(s.days_since_start + 3, s.last_day)
LEFT JOIN stats in7 ON in7.pool_address = s.pool_address AND in7.days_since_start >= 7
    AND in7.days_since_start = least(s.days_since_start + 7, s.last_day)
