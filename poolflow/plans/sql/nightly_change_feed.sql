-- uses: log_metrics
WITH counts AS (
    FROM log_metrics SEMI JOIN pools USING (pool_address)
), versions AS (
    SELECT run_date, unnest([false, true]) AS is_after
    FROM (SELECT DISTINCT metric_date AS run_date FROM counts ORDER BY 1 DESC LIMIT 7)
), merged AS (
    SELECT run_date, is_after, pool_address, metric_date,
           coalesce(if(metric_date < run_date + is_after::INT, c.tx_count, NULL), s.tx_count) AS n
    FROM daily_metrics s FULL JOIN counts c USING (pool_address, metric_date), versions
), features AS (
    SELECT run_date, is_after, pool_address, metric_date,
           [n, sum(n) OVER history, lead(n, 3) OVER history, lead(n, 7) OVER history]::BIGINT[] AS f
    FROM merged
    WHERE n IS NOT NULL
    WINDOW history AS (PARTITION BY run_date, is_after, pool_address ORDER BY metric_date)
)
SELECT run_date, pool_address, metric_date,
       CASE WHEN count(*) OVER own = 1 THEN 'insert' WHEN is_after THEN 'after' ELSE 'before' END
           AS change,
       f[1] AS tx_count, f[2] AS tx_count_cumulative,
       f[3] AS target_tx_3d_ahead, f[4] AS target_tx_7d_ahead
FROM features
WINDOW own AS (PARTITION BY run_date, pool_address, metric_date)
QUALIFY count(*) OVER own = 1 OR min(f::VARCHAR) OVER own != max(f::VARCHAR) OVER own
