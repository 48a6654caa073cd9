SELECT line_id, folder, f[1] AS tx_hash, f[2] AS contract, f[3] AS input_token,
       f[4] AS output_token, try_cast(f[5] AS BIGINT) AS block_number,
       coalesce(f[6], 'Unknown') AS protocol, coalesce(f[7], '') AS pool_id,
       coalesce(f[8], '') AS sender, coalesce(f[9], '') AS fee
FROM (
    SELECT *, string_split(regexp_replace(line_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), ',') AS f
    FROM route_lines
)
WHERE len(f) IN (5, 9) AND regexp_full_match(f[5], '[0-9]{1,18}')
