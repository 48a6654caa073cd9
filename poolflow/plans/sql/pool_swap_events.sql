-- uses: logs, head, settings
SELECT tx_hash, log_index, block_number
FROM logs JOIN head ON block_number BETWEEN head_block - 216000 AND head_block
WHERE event = 'v3_swap' AND pool_address = (SELECT price_pool FROM settings)
