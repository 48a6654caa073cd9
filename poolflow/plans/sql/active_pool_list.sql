-- uses: swaps, head
SELECT pool_address, max(block_number) AS last_block
FROM swaps JOIN head ON block_number BETWEEN head_block - 216000 AND head_block
GROUP BY pool_address
