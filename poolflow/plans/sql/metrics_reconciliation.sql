-- uses: log_metrics
SELECT pool_address, metric_date, s.tx_count::BIGINT AS stored_tx_count, l.tx_count AS log_tx_count,
       coalesce(l.tx_count, 0) - coalesce(s.tx_count, 0) AS difference,
       CASE WHEN l.tx_count IS NULL THEN 'only_stored' WHEN s.tx_count IS NULL THEN 'only_logs'
            WHEN difference = 0 THEN 'match' ELSE 'differs'
       END AS status
FROM daily_metrics s FULL JOIN log_metrics l USING (pool_address, metric_date)
WHERE metric_date IN (
    SELECT metric_date FROM daily_metrics INTERSECT SELECT metric_date FROM log_metrics)
