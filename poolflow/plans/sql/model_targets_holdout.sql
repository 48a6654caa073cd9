-- uses: panel
SELECT *,
       if(row_number() OVER (PARTITION BY horizon ORDER BY metric_date DESC, pool_address DESC)
              <= ceil(count(*) OVER (PARTITION BY horizon) / 10),
          'holdout', 'train') AS split
FROM (
    SELECT horizon, pool_address, metric_date,
           lead(metric_date, horizon) OVER history AS target_date,
           lead(x, horizon) OVER history - x AS target
    FROM (SELECT *, unnest([1, 3, 7]) AS horizon FROM panel)
    WINDOW history AS (PARTITION BY horizon, pool_address ORDER BY metric_date)
)
WHERE target IS NOT NULL
