-- uses: classified
FROM (
    SELECT pool_address,
           unnest(['token0', 'token1', 'token0_symbol', 'token1_symbol', 'fee_tier', 'pool_type'])
               AS field,
           unnest([s.token0, s.token1, s.token0_symbol, s.token1_symbol, s.fee_tier::VARCHAR,
                   s.pool_type]) AS stored_value,
           unnest([c.token0, c.token1, c.token0_symbol, c.token1_symbol, c.fee::VARCHAR,
                   c.pool_type]) AS current_value
    FROM pools s JOIN classified c USING (pool_address)
)
WHERE stored_value IS DISTINCT FROM current_value
