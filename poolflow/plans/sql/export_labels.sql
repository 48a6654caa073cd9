SELECT pool_address, metric_date,
       ['other', 'stable_other', 'stable_stable'][1 + len(list_filter(
           [token0_symbol, token1_symbol],
           lambda symbol: upper(symbol) IN ('USDC', 'USDT', 'DAI', 'FRAX', 'BUSD', 'TUSD', 'USDP',
                                            'GUSD', 'LUSD', 'USDD', 'GHO', 'PYUSD')
       ))] AS stablecoin_pair_type,
       CASE WHEN tx_count >= 20 THEN 'high' WHEN tx_count >= 5 THEN 'medium' ELSE 'low' END
           AS activity_level,
       CASE WHEN age >= 90 THEN 'established' WHEN age >= 30 THEN 'mature'
            WHEN age >= 7 THEN 'young' ELSE 'new'
       END AS pool_maturity,
       CASE WHEN total = 0 THEN ''
            WHEN n < 7 OR 700 * squares < 109 * total * total THEN 'low_vol'
            WHEN 700 * squares < 149 * total * total THEN 'medium_vol'
            ELSE 'high_vol'
       END AS volatility_level
FROM (
    SELECT *, metric_date - min(metric_date) OVER (PARTITION BY pool_address) AS age,
           count(*) OVER week AS n, sum(tx_count) OVER week AS total,
           sum(tx_count::HUGEINT * tx_count) OVER week AS squares
    FROM daily_metrics
    WINDOW week AS (PARTITION BY pool_address ORDER BY metric_date ROWS 6 PRECEDING)
)
JOIN pools USING (pool_address)
