-- uses: settings
-- The pools with wrapped ETH on a side. A token counts only if it gave every answer.
SELECT p.*, lower(token0) = weth AS eth_is_token0,
       (CASE WHEN eth_is_token0 THEN reserve0 ELSE reserve1 END)::DOUBLE / 1e18 AS eth_reserve,
       coalesce(t0.symbol, 'UNKNOWN') AS symbol0, coalesce(t0.decimals, 18) AS decimals0,
       coalesce(t1.symbol, 'UNKNOWN') AS symbol1, coalesce(t1.decimals, 18) AS decimals1,
       nullif(pow(slot0.sqrt_price_x96::DOUBLE / pow(2, 96), 2) * pow(10, decimals0 - decimals1), 0)
           AS price
FROM pool_contracts p
JOIN settings ON weth IN (lower(token0), lower(token1))
LEFT JOIN (FROM token_contracts WHERE COLUMNS(*) IS NOT NULL) t0 ON t0.token_address = lower(token0)
LEFT JOIN (FROM token_contracts WHERE COLUMNS(*) IS NOT NULL) t1 ON t1.token_address = lower(token1)
