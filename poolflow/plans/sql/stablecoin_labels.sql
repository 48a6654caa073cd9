-- uses: pool_day_labels
FROM pool_day_labels
