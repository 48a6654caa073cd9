-- uses: decoded_swaps, head, blocks
WITH recent AS (
    FROM decoded_swaps JOIN head ON block_number BETWEEN head_block - 216000 AND head_block
), samples AS (
    SELECT block_number AS sample
    FROM recent
    QUALIFY row_number() OVER (ORDER BY block_number) - 1
        IN (0, count(*) OVER () // 2, count(*) OVER () - 1)
)
SELECT tx_hash, log_index, s.block_number, sample_block, b.block_time AS sample_time,
       address AS pool_address, sender, recipient, amount0, amount1, sqrt_price_x96, liquidity, tick
FROM (
    SELECT *, (SELECT arg_min(sample, (abs(sample - block_number), sample)) FROM samples)
               AS sample_block
    FROM recent
) s
LEFT JOIN blocks b ON b.block_number = sample_block
