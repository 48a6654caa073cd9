-- uses: valid_lines
SELECT DISTINCT frame, least(input_token, output_token) AS node1,
       greatest(input_token, output_token) AS node2, contract, 'UNKNOWN' AS label, min_txns
FROM (
    SELECT *, greatest(1, count(*) OVER (PARTITION BY frame) // 50) AS min_txns
    FROM (
        SELECT *, max(block_number) OVER () - block_number AS age,
               bool_or(folder = 'fresh') OVER (PARTITION BY tx_hash) AS refetched
        FROM valid_lines
    )
    JOIN (VALUES ('1D', 7200), ('3D', 21600), ('1W', 50400), ('3W', 151200), ('1M', 302400))
        AS frames(frame, span)
        ON folder = 'fresh' OR folder = 'rolling' AND age <= span AND NOT refetched
)
WHERE '' NOT IN (contract, input_token, output_token)
QUALIFY count(*) OVER (PARTITION BY frame, contract) >= min_txns AND node1 <> node2
