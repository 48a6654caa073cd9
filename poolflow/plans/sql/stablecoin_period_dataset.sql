WITH files AS (
    FROM swap_files
    WHERE regexp_matches(file_name, '^stablecoin_txs_2025-0[3-6]-') AND pool_address IS NOT NULL
), days AS (
    SELECT pool_address, swap_date, count(file_name) AS tx_count
    FROM (
        SELECT pool_address,
               unnest(generate_series(min(swap_date), max(swap_date), INTERVAL 1 DAY))::DATE
                   AS swap_date
        FROM files
        GROUP BY pool_address
    )
    LEFT JOIN files USING (pool_address, swap_date)
    GROUP BY ALL
)
SELECT pool_address, swap_date, coalesce(pool_name, 'Unknown Pool') AS pool_name, tx_count,
       avg(tx_count) OVER (history ROWS 6 PRECEDING) AS tx_count_7d_avg,
       (sum(tx_count) OVER history)::BIGINT AS tx_count_cumulative,
       if(CASE
           WHEN count(DISTINCT swap_date) OVER () >= 7
           THEN dense_rank() OVER (ORDER BY swap_date) <= count(DISTINCT swap_date) OVER () * 4 // 5
           ELSE row_number() OVER (ORDER BY swap_date, pool_address) <= count(*) OVER () * 4 // 5
       END, 'train', 'test') AS split
FROM days LEFT JOIN pool_info USING (pool_address)
WINDOW history AS (PARTITION BY pool_address ORDER BY swap_date)
