-- uses: log_metrics, classified
SELECT pool_address, metric_date, coalesce(n.tx_count, s.tx_count) AS tx_count,
       coalesce(n.unique_users, s.unique_users) AS unique_users,
       CASE WHEN n.tx_count IS NULL THEN 'kept' WHEN s.tx_count IS NULL THEN 'inserted'
            ELSE 'updated'
       END AS action
FROM daily_metrics s
FULL JOIN (
    FROM log_metrics
    WHERE pool_address IN (SELECT pool_address FROM pools UNION SELECT pool_address FROM classified)
) n USING (pool_address, metric_date)
