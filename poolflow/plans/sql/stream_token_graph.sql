-- uses: distinct_lines
WITH week AS (
    FROM distinct_lines QUALIFY block_number >= max(block_number) OVER () - 50400
), named AS (
    FROM week WHERE '' NOT IN (contract, input_token, output_token)
    QUALIFY count(*) OVER (PARTITION BY contract) >= (SELECT count(*) // 50 FROM week)
)
SELECT least(input_token, output_token) AS node1, greatest(input_token, output_token) AS node2,
       contract, count(*) AS swap_count, max(block_number) AS last_block
FROM named
WHERE input_token <> output_token
GROUP BY ALL
