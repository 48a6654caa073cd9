-- uses: distinct_lines
WITH graphs AS (
    SELECT DISTINCT days_back, least(input_token, output_token) AS node1,
           greatest(input_token, output_token) AS node2, contract
    FROM (
        SELECT *, greatest(1, count(*) OVER (PARTITION BY days_back) // 50) AS threshold
        FROM (
            SELECT *, (max(block_number) OVER () - block_number) // 7200 AS days_back
            FROM distinct_lines
        )
    )
    WHERE '' NOT IN (contract, input_token, output_token)
    QUALIFY count(*) OVER (PARTITION BY days_back, contract) >= threshold AND node1 <> node2
)
SELECT today.*, before.days_back IS NULL AS is_new
FROM graphs today
LEFT JOIN graphs before ON before.days_back = today.days_back + 1
    AND (before.node1, before.node2, before.contract) = (today.node1, today.node2, today.contract)
