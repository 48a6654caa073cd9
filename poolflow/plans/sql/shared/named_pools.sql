SELECT pool_address,
       coalesce(nullif(token0_symbol, '') || '/' || nullif(token1_symbol, ''), 'Unknown Pool')
           AS pool_name,
       coalesce(nullif(token0_symbol, ''), 'TOKEN0') AS token0_symbol,
       coalesce(nullif(token1_symbol, ''), 'TOKEN1') AS token1_symbol,
       fee_tier AS fee, fee_tier / 1000000 AS fee_percentage, pool_type
FROM pools
