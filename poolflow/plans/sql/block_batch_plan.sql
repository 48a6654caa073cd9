-- uses: swaps, head
SELECT (row_number() OVER (ORDER BY from_block))::INT AS batch_number, from_block,
       least(from_block + 1999, head_block) AS to_block, count(tx_hash) AS swap_count,
       count(DISTINCT pool_address) AS pool_count,
       (sum(count(tx_hash)) OVER (ORDER BY from_block))::BIGINT AS running_swaps
FROM (SELECT unnest(range(head_block - 216000, head_block + 1, 2000)) AS from_block, * FROM head)
LEFT JOIN swaps ON block_number BETWEEN from_block AND least(from_block + 1999, head_block)
GROUP BY from_block, head_block
