-- uses: valid_lines
SELECT frame, contract, count(*) AS line_count, min(block_number) AS first_block,
       max(block_number) AS last_block
FROM (
    SELECT *, max(block_number) OVER () - block_number AS age,
           bool_or(folder = 'fresh') OVER (PARTITION BY tx_hash) AS refetched
    FROM valid_lines
)
JOIN (VALUES ('1D', 7200), ('3D', 21600), ('1W', 50400), ('3W', 151200), ('1M', 302400))
    AS frames(frame, span)
    ON folder = 'fresh' OR folder = 'rolling' AND age <= span AND NOT refetched
GROUP BY ALL
