SELECT pool_address, metric_date, tx_count::BIGINT AS tx_count,
       unique_users::BIGINT AS unique_users, ln(tx_count::BIGINT + 1) AS x
FROM daily_metrics
QUALIFY count(*) OVER (PARTITION BY pool_address)
    = (SELECT count(DISTINCT metric_date) FROM daily_metrics)
