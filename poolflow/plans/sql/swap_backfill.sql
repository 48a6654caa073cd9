-- uses: decoded_swaps, head, blocks
SELECT tx_hash, log_index, s.block_number, b.block_time AS batch_time, pool_address, sender,
       recipient, amount0, amount1, sqrt_price_x96, liquidity, tick
FROM (
    SELECT *, block_number - (block_number - head_block + 216000) % 1000 AS batch_start,
           (batch_start + least(batch_start + 999, head_block)) // 2 AS middle
    FROM decoded_swaps JOIN head ON block_number BETWEEN head_block - 216000 AND head_block
) s
ASOF LEFT JOIN blocks b ON s.middle >= b.block_number
