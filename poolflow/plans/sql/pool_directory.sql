-- uses: named_pools
SELECT pool_address, metric_date, pool_name, token0_symbol, token1_symbol, fee_percentage,
       pool_type, tx_count::BIGINT AS tx_count,
       count(*) OVER (PARTITION BY metric_date) AS total_pools
FROM daily_metrics JOIN named_pools USING (pool_address)
QUALIFY metric_date = max(metric_date) OVER ()
