-- uses: valid_lines
SELECT DISTINCT unnest([lower(input_token), lower(output_token)]) AS token,
       unnest([lower(output_token), lower(input_token)]) AS neighbour, lower(contract) AS contract
FROM valid_lines
WHERE '' NOT IN (contract, input_token, output_token) AND lower(input_token) <> lower(output_token)
