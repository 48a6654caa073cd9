-- uses: swaps, classified
SELECT pool_address, count(*) AS swap_count, min(block_number) AS first_block,
       max(block_number) AS last_block,
       pool_address IN (SELECT pool_address FROM classified) AS resolvable
FROM swaps ANTI JOIN pools USING (pool_address)
GROUP BY pool_address
