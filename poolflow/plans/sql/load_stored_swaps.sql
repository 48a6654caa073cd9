-- uses: decoded_swaps
SELECT tx_hash, pool_address, block_number, block_time, sender, recipient, amount0, amount1,
       'kept' AS action
FROM stored_swaps
UNION ALL
SELECT tx_hash, pool_address, block_number, block_time, sender, recipient, amount0, amount1,
       'inserted'
FROM decoded_swaps
SEMI JOIN pools USING (pool_address)
ANTI JOIN stored_swaps USING (tx_hash, pool_address)
WHERE block_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_hash, pool_address ORDER BY log_index) = 1
