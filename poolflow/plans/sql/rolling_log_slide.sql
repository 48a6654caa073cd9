-- uses: valid_lines
SELECT line_id, tx_hash, block_number,
       CASE WHEN folder = 'fresh' THEN 'added'
            WHEN block_number BETWEEN start - 300 AND start - 1 THEN 'evicted'
            WHEN tx_hash IN (SELECT tx_hash FROM valid_lines WHERE folder = 'fresh') THEN 'replaced'
            WHEN block_number < start THEN 'stale'
            ELSE 'kept'
       END AS action
FROM (SELECT *, max(block_number) OVER () - 302400 AS start FROM valid_lines)
