SELECT DISTINCT least(f[3], f[4]) AS node1, greatest(f[3], f[4]) AS node2, f[2] AS contract,
       'UNKNOWN' AS label
FROM (SELECT string_split(line_text, ',') AS f FROM route_lines)
WHERE len(f) >= 5 AND f[1] <> 'Transaction Hash' AND '' NOT IN (f[2], f[3], f[4])
QUALIFY count(*) OVER (PARTITION BY f[2]) >= 10 AND f[3] <> f[4]
