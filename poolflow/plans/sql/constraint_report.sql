SELECT 'pool_type' AS rule, count(*) AS checked_rows,
       count(*) FILTER (pool_type NOT IN ('eth_paired', 'stablecoin', 'other')) AS violations
FROM pools
UNION ALL
SELECT 'metric_pool', count(*), count(*) FILTER (p.pool_address IS NULL)
FROM daily_metrics LEFT JOIN pools p USING (pool_address)
UNION ALL
SELECT 'swap_pool', count(*), count(*) FILTER (p.pool_address IS NULL)
FROM stored_swaps LEFT JOIN pools p USING (pool_address)
UNION ALL
SELECT 'file_pool', count(*), count(f.pool_address) - count(p.pool_address)
FROM swap_files f LEFT JOIN pools p USING (pool_address)
UNION ALL
SELECT 'file_required', count(*),
       count(*) FILTER (
           block_number IS NULL OR tx_hash IS NULL OR pool_address IS NULL OR swap_date IS NULL)
FROM swap_files
UNION ALL
SELECT 'file_unique', count(*),
       count(*) FILTER (copy > 1 AND tx_hash IS NOT NULL AND pool_address IS NOT NULL)
FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash, pool_address) AS copy FROM swap_files)
UNION ALL
SELECT 'info_required', count(*), count(*) FILTER (token0 IS NULL OR token1 IS NULL OR fee IS NULL)
FROM pool_info
UNION ALL
SELECT 'symbol_length', count(*), count(*) FILTER (length(symbol) > 20)
FROM token_contracts
