-- uses: logs, blocks
SELECT tx_hash, log_index, block_number, block_time, block_date AS metric_date, address,
       pool_address, words,
       '0x' || lower(topics[2][27:]) AS sender,
       '0x' || lower(topics[3][27:]) AS recipient
FROM logs LEFT JOIN blocks USING (block_number)
WHERE event = 'v3_swap' AND well_formed
