-- uses: swaps
SELECT tx_hash, log_index, block_number, block_time, pool_address, sender, recipient FROM swaps
