-- uses: rolling_stats
SELECT pool_address, metric_date, tx_count, unique_users, tx_count_7d_avg, tx_count_7d_std,
       tx_count_3d_avg, tx_count_cumulative
FROM rolling_stats
WHERE recency <= 7
