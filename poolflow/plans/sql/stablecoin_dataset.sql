-- uses: pool_days
SELECT pool_address, swap_date, tx_count,
       CASE WHEN len(pieces) IS DISTINCT FROM 2 THEN 'unknown'
            WHEN pieces <@ ['USDC', 'USDT', 'DAI', 'FRAX'] THEN 'major_usd'
            WHEN pieces && ['USDE', 'SUSDE', 'USDS', 'SUSDS', 'OUSD', 'SYRUPUSDC']
            THEN 'yield_bearing'
            WHEN pieces && ['EUROC', 'EURT'] THEN 'eur_stablecoin'
            WHEN pieces <@ ['USDC', 'USDT', 'DAI', 'FRAX', 'TUSD', 'GUSD', 'PYUSD', 'GHO', 'FRXUSD',
                            'RLUSD', 'MUSD', 'USDP', 'USDD', 'USTC', 'WCUSD']
            THEN 'mixed_usd'
            ELSE 'other'
       END AS stablecoin_pair_type,
       CASE WHEN days_since_start > 90 THEN 'established' WHEN days_since_start > 30 THEN 'mature'
            WHEN days_since_start > 7 THEN 'young' WHEN days_since_start > 0 THEN 'new'
       END AS pool_maturity,
       split
FROM pool_days
LEFT JOIN (
    SELECT pool_address,
           list_transform(string_split(pool_name, '/'), lambda p: upper(trim(p, ' '))) AS pieces
    FROM pool_info
) USING (pool_address)
