-- uses: pool_day_labels
SELECT feature, label, count(*) AS pool_days,
       100 * count(*) / (SELECT count(*) FROM pool_day_labels) AS pool_day_percent
FROM pool_day_labels
UNPIVOT (
    label FOR feature IN (stablecoin_pair_type, activity_level, pool_maturity, volatility_level))
GROUP BY feature, label
