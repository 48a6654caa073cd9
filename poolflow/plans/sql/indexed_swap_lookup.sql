-- uses: swaps, watched
SELECT 'key' AS lookup, * FROM stored_swaps SEMI JOIN swaps USING (tx_hash, pool_address)
UNION ALL
SELECT 'pool', * FROM stored_swaps SEMI JOIN watched USING (pool_address)
UNION ALL
SELECT 'block', * FROM stored_swaps QUALIFY block_number >= max(block_number) OVER () - 7200
UNION ALL
SELECT 'time', * FROM stored_swaps
WHERE block_time >= '2024-12-01 00:00:00+00' AND block_time < '2024-12-08 00:00:00+00'
