-- uses: classified
SELECT pool_address, coalesce(s.token0, c.token0) AS token0, coalesce(s.token1, c.token1) AS token1,
       coalesce(c.token0_symbol, s.token0_symbol) AS token0_symbol,
       coalesce(c.token1_symbol, s.token1_symbol) AS token1_symbol,
       coalesce(s.fee_tier, c.fee) AS fee_tier, coalesce(s.pool_type, c.pool_type) AS pool_type,
       CASE WHEN c.fee IS NULL THEN 'kept' WHEN s.fee_tier IS NULL THEN 'inserted' ELSE 'updated'
       END AS action
FROM pools s FULL JOIN classified c USING (pool_address)
