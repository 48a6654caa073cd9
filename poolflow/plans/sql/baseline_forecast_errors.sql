-- uses: panel
SELECT horizon, forecast, count(*) AS examples, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(if(abs(e) <= 0.9, e * e / 2, 0.9 * (abs(e) - 0.45))) AS huber
FROM (
    SELECT horizon, unnest(['zero', 'last_growth', 'weekly_level']) AS forecast,
           unnest([0, last_growth, weekly_level]) - target AS e
    FROM (
        SELECT horizon, lead(x, horizon) OVER history - x AS target,
               coalesce(x - lag(x) OVER history, 0) AS last_growth,
               avg(x) OVER (history ROWS 6 PRECEDING) - x AS weekly_level
        FROM (SELECT *, unnest([1, 3, 7]) AS horizon FROM panel)
        WINDOW history AS (PARTITION BY horizon, pool_address ORDER BY metric_date)
    )
)
WHERE e IS NOT NULL
GROUP BY ALL
