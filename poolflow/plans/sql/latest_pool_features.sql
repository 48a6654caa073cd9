-- uses: rolling_stats
SELECT pool_address, metric_date, tx_count, unique_users, tx_count_7d_avg, tx_count_7d_std,
       tx_count_3d_avg, tx_count_cumulative, prev_tx_count, token0_symbol, token1_symbol, fee_tier,
       pool_type, tx_growth_rate
FROM rolling_stats JOIN pools USING (pool_address)
WHERE recency = 1
