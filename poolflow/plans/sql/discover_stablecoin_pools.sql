-- uses: stable_creations, watched
SELECT pool_address, pool_address IN (FROM watched) AS is_watched, token0, token1,
       block_number AS created_block
FROM (
    FROM stable_creations
    QUALIFY row_number() OVER (
        PARTITION BY pool_address ORDER BY block_number, log_index, tx_hash) = 1
)
FULL JOIN watched USING (pool_address)
