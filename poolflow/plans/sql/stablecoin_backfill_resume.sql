-- uses: swaps, calendar
SELECT swap_date, tx_hash, log_index, block_number, pool_address
FROM calendar JOIN swaps ON block_number BETWEEN observed_start AND observed_start + 7199
WHERE swap_date BETWEEN '2025-01-05' AND '2025-03-01'
  AND 'stablecoin_txs_' || swap_date || '.csv' NOT IN (SELECT file_name FROM swap_files)
  AND pool_address IN (SELECT pool_address FROM pools WHERE pool_type = 'stablecoin')
