-- uses: rolling_stats, named_pools
SELECT pool_address, metric_date, tx_count, unique_users, named_pools.* EXCLUDE (pool_address),
       tx_count_3d_avg, tx_count_7d_avg,
       CASE WHEN day_number < 7 THEN 0 ELSE sqrt(spread / 49) END AS tx_count_7d_std,
       tx_count_cumulative, (metric_date - min(metric_date) OVER history)::INT AS days_since_start,
       day_number, tx_growth_rate,
       lead(tx_count, 3) OVER history AS target_tx_3d_ahead,
       CASE WHEN recency > 3
            THEN avg(tx_count) OVER (history ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
       END AS target_tx_3d_avg_ahead,
       lead(tx_count, 7) OVER history AS target_tx_7d_ahead,
       CASE WHEN recency > 7
            THEN avg(tx_count) OVER (history ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
       END AS target_tx_7d_avg_ahead
FROM rolling_stats JOIN named_pools USING (pool_address)
WINDOW history AS (PARTITION BY pool_address ORDER BY metric_date)
