-- uses: rolling_stats, named_pools, settings
SELECT pool_address, pool_name, metric_date, tx_count, unique_users, tx_count_cumulative
FROM rolling_stats JOIN named_pools USING (pool_address)
WHERE pool_address = (SELECT price_pool FROM settings)
