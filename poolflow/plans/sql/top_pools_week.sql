SELECT (row_number() OVER (ORDER BY sum(tx_count) DESC, pool_address))::INT AS place, pool_address,
       sum(tx_count)::BIGINT AS total_txs
FROM daily_metrics
WHERE metric_date >= (SELECT max(metric_date) - 7 FROM daily_metrics)
GROUP BY pool_address
QUALIFY place <= 100
