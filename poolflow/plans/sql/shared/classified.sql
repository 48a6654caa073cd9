-- uses: settings, stablecoins
SELECT pool_address, lower(token0) AS token0, lower(token1) AS token1,
       coalesce(t0.symbol, 'UNKNOWN') AS token0_symbol,
       coalesce(t1.symbol, 'UNKNOWN') AS token1_symbol,
       fee,
       CASE WHEN (SELECT weth FROM settings) IN (lower(token0), lower(token1)) THEN 'eth_paired'
            WHEN lower(token0) IN (FROM stablecoins) AND lower(token1) IN (FROM stablecoins)
            THEN 'stablecoin'
            ELSE 'other'
       END AS pool_type
FROM pool_contracts
LEFT JOIN token_contracts t0 ON t0.token_address = lower(token0) AND t0.decimals IS NOT NULL
LEFT JOIN token_contracts t1 ON t1.token_address = lower(token1) AND t1.decimals IS NOT NULL
WHERE token0 IS NOT NULL AND token1 IS NOT NULL AND fee IS NOT NULL
