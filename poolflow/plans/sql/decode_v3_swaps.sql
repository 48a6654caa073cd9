-- uses: decoded_swaps
SELECT tx_hash, log_index, block_number, block_time, pool_address, sender, recipient, amount0,
       amount1, sqrt_price_x96, liquidity, tick
FROM decoded_swaps
