-- uses: labelled_logs
SELECT tx_hash, log_index, block_number, pool_address AS address, protocol
FROM labelled_logs
WHERE routed
