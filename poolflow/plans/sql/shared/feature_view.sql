-- uses: rolling_stats
SELECT pool_address, metric_date, tx_count, unique_users, tx_count_7d_avg, tx_count_3d_avg,
       coalesce(tx_count_7d_std, 0) AS tx_count_7d_std, tx_count_cumulative,
       day_number AS days_since_start, tx_growth_rate, token0_symbol, token1_symbol, fee_tier,
       pool_type, fee_tier / 10000 AS fee_percentage
FROM rolling_stats JOIN pools USING (pool_address)
