-- uses: pool_days
SELECT pool_address, swap_date,
       CASE WHEN len(pieces) IS DISTINCT FROM 2 THEN 'other'
            WHEN pieces <@ ['USDC', 'USDT', 'DAI', 'FRAX'] THEN 'major_usd'
            WHEN pieces && ['USDE', 'SUSDE', 'USDS', 'SUSDS'] THEN 'yield_bearing'
            WHEN pieces && ['EUROC', 'EURT'] THEN 'eur_stablecoin'
            WHEN pieces <@ ['USDC', 'USDT', 'DAI', 'FRAX', 'TUSD', 'GUSD', 'PYUSD', 'GHO', 'FRXUSD']
            THEN 'mixed_usd'
            ELSE 'other'
       END AS stablecoin_pair_type,
       CASE WHEN tx_count > 20 THEN 'high' WHEN tx_count > 5 THEN 'medium'
            WHEN tx_count > 1 THEN 'low' WHEN tx_count > 0 THEN 'very_low'
       END AS activity_level,
       CASE WHEN days_since_start > 90 THEN 'established' WHEN days_since_start > 30 THEN 'mature'
            WHEN days_since_start > 7 THEN 'young' ELSE 'new'
       END AS pool_maturity,
       CASE WHEN variance > 2500 THEN 'high_vol' WHEN variance > 100 THEN 'medium_vol'
            WHEN variance > 4 THEN 'low_vol' WHEN variance > 0 THEN 'stable'
       END AS volatility_level
FROM (
    SELECT pool_days.*,
           list_transform(string_split(pool_name, '/'), lambda p: upper(trim(p, ' '))) AS pieces,
           round(var_samp(tx_count) OVER (
               PARTITION BY pool_address ORDER BY swap_date ROWS 6 PRECEDING), 4) AS variance
    FROM pool_days LEFT JOIN pool_info USING (pool_address)
)
