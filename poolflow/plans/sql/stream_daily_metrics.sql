-- uses: log_metrics
FROM log_metrics
