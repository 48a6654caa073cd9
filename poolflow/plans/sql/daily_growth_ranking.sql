-- uses: rolling_stats
SELECT pool_address, metric_date, ln(r) AS growth_rate, 100 * (r - 1) AS growth_percent,
       rank() OVER (PARTITION BY metric_date ORDER BY exact DESC)
           + (count(*) OVER (PARTITION BY metric_date, exact) - 1) / 2 AS growth_rank,
       floor(growth_rank)::BIGINT AS whole_rank
FROM (
    SELECT *, (tx_count + 1) / (prev_tx_count + 1) AS r,
           ((tx_count + 1)::HUGEINT << 64) // (prev_tx_count + 1) AS exact
    FROM rolling_stats
    WHERE prev_tx_count IS NOT NULL
)
