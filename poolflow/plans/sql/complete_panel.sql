-- uses: panel
SELECT pool_address, metric_date, tx_count, unique_users FROM panel
