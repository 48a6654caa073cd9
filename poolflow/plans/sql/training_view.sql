-- uses: feature_view
SELECT f.* EXCLUDE (token0_symbol, token1_symbol, pool_type), pool_type,
       later.tx_count::BIGINT AS target_tx_7d_ahead,
       later.tx_count::DOUBLE AS target_tx_7d_avg_ahead
FROM feature_view f
LEFT JOIN daily_metrics later
    ON later.pool_address = f.pool_address AND later.metric_date = f.metric_date + 7
WHERE f.metric_date >= (SELECT max(metric_date) - 37 FROM daily_metrics)
