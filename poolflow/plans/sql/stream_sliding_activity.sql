-- uses: distinct_lines
SELECT window_start, window_start + 7200 AS window_end, contract, count(*) AS swap_count
FROM (SELECT *, (block_number // 300 - unnest(range(24))) * 300 AS window_start FROM distinct_lines)
WHERE contract <> ''
GROUP BY ALL
