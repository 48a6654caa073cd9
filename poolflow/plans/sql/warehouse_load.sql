WITH judged_pools AS (
    SELECT pool_address, fee_tier,
           CASE WHEN coalesce(pool_type, '') NOT IN ('eth_paired', 'stablecoin', 'other')
                THEN 'pool_type'
                WHEN length(token0_symbol) > 20 OR length(token1_symbol) > 20 THEN 'symbol_length'
                ELSE 'loaded'
           END AS pool_outcome
    FROM pools
), children AS (
    SELECT 'daily_metrics' AS table_name, pool_address, tx_count::VARCHAR AS amount0,
           NULL AS amount1
    FROM daily_metrics
    UNION ALL
    SELECT 'stored_swaps', pool_address, amount0, amount1 FROM stored_swaps
), judged AS (
    SELECT 'pools' AS table_name, pool_address, pool_outcome AS outcome, fee_tier::VARCHAR AS amount
    FROM judged_pools
    UNION ALL
    SELECT table_name, pool_address,
           CASE WHEN pool_outcome IS NULL THEN 'unknown_pool'
                WHEN pool_outcome != 'loaded' THEN 'rejected_pool'
                WHEN NOT regexp_full_match(amount0, '-?[0-9]{1,78}')
                  OR NOT regexp_full_match(amount1, '-?[0-9]{1,78}') THEN 'amount'
                ELSE 'loaded'
           END,
           if(regexp_full_match(amount0, '-?[0-9]{1,78}'), amount0, NULL)
    FROM children LEFT JOIN judged_pools USING (pool_address)
)
SELECT table_name, pool_address, outcome, count(*) AS row_count,
       regexp_replace(sum(coalesce(amount, '0')::BIGNUM)::VARCHAR, '^-0$', '0') AS control_total
FROM judged
GROUP BY ALL
