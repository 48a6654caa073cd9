SELECT block_number AS head_block, block_time AS head_time
FROM block_headers
ORDER BY block_number DESC
LIMIT 1
