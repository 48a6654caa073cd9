-- Every calendar day of each pool of the swap files, with the side of the split by date.
SELECT *,
       CASE WHEN dense_rank() OVER (ORDER BY swap_date)
                 <= greatest(1, count(DISTINCT swap_date) OVER () * 4 // 5)
            THEN 'train' ELSE 'test'
       END AS split
FROM (
    SELECT d.pool_address, d.swap_date, (d.swap_date - d.first_date)::INT AS days_since_start,
           count(f.file_name) AS tx_count, count(DISTINCT f.tx_hash) AS unique_users
    FROM (
        SELECT pool_address, min(swap_date) AS first_date,
               unnest(generate_series(min(swap_date), max(swap_date), INTERVAL 1 DAY))::DATE
                   AS swap_date
        FROM swap_files
        WHERE pool_address IS NOT NULL
        GROUP BY pool_address
    ) d
    LEFT JOIN swap_files f USING (pool_address, swap_date)
    GROUP BY ALL
)
