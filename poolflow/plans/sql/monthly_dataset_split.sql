-- uses: pool_days
SELECT pool_address, swap_date, tx_count, period, if(dates >= 7, 'dates', 'rows') AS method,
       if(CASE WHEN dates >= 7 THEN date_place <= dates * 4 // 5 ELSE row_place <= n * 4 // 5 END,
          'train', 'test') AS split
FROM (
    SELECT *, count(DISTINCT swap_date) OVER month AS dates, count(*) OVER month AS n,
           dense_rank() OVER (month ORDER BY swap_date) AS date_place,
           row_number() OVER (month ORDER BY swap_date, pool_address) AS row_place
    FROM (SELECT *, strftime(swap_date, '%Y-%m') AS period FROM pool_days)
    WINDOW month AS (PARTITION BY period)
)
