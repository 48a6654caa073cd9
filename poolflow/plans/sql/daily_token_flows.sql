-- uses: logs, blocks
-- Big numbers can only be added and subtracted exactly, so sixteen additions make one hex place.
WITH decoded AS (
    SELECT event, pool_address, block_date AS flow_date, words,
           list_transform(words[:4], lambda word: list_reduce(
               list_transform(
                   string_split('0' || ltrim(if(
                       event = 'v3_swap' AND word >= '8',
                       translate(word, '0123456789abcdef', 'fedcba9876543210'), word), '0'), ''),
                   lambda digit: ('0x' || digit)::INT::BIGNUM),
               lambda n, digit:
                   n + n + n + n + n + n + n + n + n + n + n + n + n + n + n + n + digit
           )) AS numbers
    FROM logs JOIN blocks USING (block_number)
    WHERE well_formed AND event IN ('v3_swap', 'v2_swap', 'curve_swap')
), legs AS (
    SELECT pool_address, flow_date,
           list_position(
               list_transform(coins, lambda c: c IS NULL OR lower(c) = '0x' || repeat('0', 40)),
               true
           ) AS list_end,
           if(len(words) < 4, side,
              try_cast('0x0' || ltrim(words[2 * side - 1], '0') AS UINTEGER) + 1::BIGINT) AS place,
           lower(if(event = 'curve_swap', coins[:coalesce(list_end - 1, len(coins))][place],
                    [token0, token1][side])) AS token_address,
           numbers[if(len(words) < 4, side, 2 * side)] AS curve_amount,
           (CASE WHEN event = 'v2_swap' THEN numbers[side] - numbers[side + 2]
                 WHEN event = 'curve_swap' THEN if(side = 1, curve_amount, -curve_amount)
                 WHEN words[side] >= '8' THEN -numbers[side] - 1::BIGNUM
                 ELSE numbers[side]
            END)::VARCHAR AS amount
    FROM (SELECT *, unnest([1, 2]) AS side FROM decoded) JOIN pool_contracts USING (pool_address)
)
SELECT token_address, flow_date, count(*) AS leg_count, count(DISTINCT pool_address) AS pool_count,
       sum(if(amount[1] = '-', '0', amount)::BIGNUM)::VARCHAR AS sold_raw,
       sum(if(amount[1] = '-', amount[2:], '0')::BIGNUM)::VARCHAR AS bought_raw,
       (sold_raw::DOUBLE + bought_raw::DOUBLE) / pow(10, coalesce(decimals, 18)) AS volume
FROM legs LEFT JOIN token_contracts USING (token_address)
WHERE token_address IS NOT NULL AND ltrim(amount, '-') != '0'
GROUP BY token_address, flow_date, decimals
