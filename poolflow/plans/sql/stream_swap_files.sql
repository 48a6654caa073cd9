-- uses: pool_days
SELECT pool_address, swap_date, tx_count, unique_users FROM pool_days
