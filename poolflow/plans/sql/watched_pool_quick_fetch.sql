-- uses: swaps, calendar, watched, classified
SELECT swap_date, tx_hash, log_index, block_number, pool_address,
       CASE WHEN fee IS NULL THEN pool_address
            ELSE coalesce(t0.symbol, 'UNKNOWN') || '/' || coalesce(t1.symbol, 'UNKNOWN')
       END AS pool_name
FROM calendar
JOIN swaps ON block_number BETWEEN observed_start AND observed_start + 7200
LEFT JOIN classified USING (pool_address)
LEFT JOIN token_contracts t0 ON t0.token_address = token0
LEFT JOIN token_contracts t1 ON t1.token_address = token1
WHERE swap_date IN ('2025-03-15', '2025-04-15', '2025-05-15') AND pool_address IN (FROM watched)
