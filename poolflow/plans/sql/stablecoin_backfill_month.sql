-- uses: swaps, calendar, watched
SELECT swap_date, tx_hash, log_index, block_number, pool_address
FROM calendar JOIN swaps ON block_number BETWEEN estimated_start AND estimated_start + 7199
WHERE month(swap_date) = 3 AND pool_address IN (FROM watched)
