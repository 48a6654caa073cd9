-- uses: decoded_swaps, head, eth_contracts
SELECT pool_address, count(tx_hash) AS swap_count,
       coalesce(sum(abs((CASE WHEN eth_is_token0 THEN amount0 ELSE amount1 END)::DOUBLE) / 1e18), 0)
           AS volume_eth,
       volume_eth * fee / 1000000 AS fees_eth, 2 * eth_reserve AS tvl_eth,
       fees_eth / nullif(tvl_eth, 0) * 365 / 30 AS annual_yield
FROM eth_contracts
LEFT JOIN (
    FROM decoded_swaps
    JOIN head ON block_number > head_block - 216000 AND block_number <= head_block
) USING (pool_address)
WHERE protocol = 'v3' AND fee IS NOT NULL AND eth_reserve IS NOT NULL
GROUP BY pool_address, fee, eth_reserve
