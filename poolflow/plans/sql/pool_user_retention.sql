-- uses: swaps
WITH visits AS (
    SELECT DISTINCT pool_address, unnest([sender, recipient]) AS user_address,
           date_trunc('week', metric_date)::DATE AS week
    FROM swaps
    WHERE metric_date IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY pool_address, cohort_week) AS cohort_users
    FROM (SELECT pool_address, user_address, min(week) AS cohort_week FROM visits GROUP BY ALL)
)
SELECT pool_address, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM visits JOIN members USING (pool_address, user_address)
GROUP BY pool_address, cohort_week, week, cohort_users
