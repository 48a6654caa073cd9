-- uses: swaps, classified
SELECT pool_address, min(block_number) AS first_block, token0_symbol, token1_symbol,
       fee AS fee_tier, pool_type
FROM swaps JOIN classified USING (pool_address) ANTI JOIN pools USING (pool_address)
GROUP BY ALL
