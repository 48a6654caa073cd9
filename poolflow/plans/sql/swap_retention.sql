SELECT *
FROM stored_swaps
WHERE block_time >= (SELECT max(block_time) FROM stored_swaps) - INTERVAL (90 * 24) HOURS
