SELECT DISTINCT block_number, block_time, timezone('UTC', block_time)::DATE AS block_date
FROM block_headers
