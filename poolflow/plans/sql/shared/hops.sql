-- uses: labelled_logs
SELECT tx_hash, log_index, address AS contract, tokens[places[1]] AS input_token,
       tokens[places[2]] AS output_token, block_number, protocol
FROM (
    SELECT l.*,
           list_position(
               list_transform(coins, lambda c: c IS NULL OR lower(c) = '0x' || repeat('0', 40)),
               true
           ) AS list_end,
           if(event = 'curve_swap', coins[:coalesce(list_end - 1, len(coins))], [token0, token1])
               AS tokens,
           CASE WHEN event = 'curve_swap' AND len(words) < 4 THEN [1, 2]
                WHEN event = 'curve_swap' THEN list_transform(
                    [words[1], words[3]],
                    lambda w: try_cast('0x0' || ltrim(w, '0') AS UINTEGER) + 1::BIGINT)
                WHEN event = 'v3_swap' AND words[1] >= '8' THEN [1, 2]
                WHEN event = 'v3_swap' AND words[1] > repeat('0', 64) THEN [2, 1]
                WHEN event = 'v2_swap' AND words[1] < words[3] THEN [1, 2]
                WHEN event = 'v2_swap' AND words[1] > words[3] THEN [2, 1]
           END AS places
    FROM labelled_logs l LEFT JOIN pool_contracts USING (pool_address)
    WHERE routed AND well_formed AND event IN ('v3_swap', 'v2_swap', 'curve_swap')
)
