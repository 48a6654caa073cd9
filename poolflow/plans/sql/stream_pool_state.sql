-- uses: decoded_swaps
SELECT pool_address, block_number, log_index, sqrt_price_x96, liquidity, tick,
       pow(sqrt_price_x96::DOUBLE / pow(2, 96), 2) AS raw_price
FROM decoded_swaps
QUALIFY row_number() OVER (
    PARTITION BY pool_address ORDER BY block_number DESC, log_index DESC, tx_hash DESC) = 1
