-- uses: feature_view, requests
SELECT line_id, f.* EXCLUDE (token0_symbol, token1_symbol, fee_percentage)
FROM requests JOIN feature_view f USING (pool_address)
QUALIFY metric_date = max(metric_date) OVER (PARTITION BY line_id)
