-- uses: swaps
-- Big numbers can only be added and subtracted exactly, so sixteen additions make one hex place.
SELECT * EXCLUDE (numbers, negative),
       (CASE WHEN negative[1] THEN -numbers[1] - 1::BIGNUM ELSE numbers[1] END)::VARCHAR AS amount0,
       (CASE WHEN negative[2] THEN -numbers[2] - 1::BIGNUM ELSE numbers[2] END)::VARCHAR AS amount1,
       numbers[3]::VARCHAR AS sqrt_price_x96,
       numbers[4]::VARCHAR AS liquidity,
       (('0x' || words[5][59:])::INT + 8388608) % 16777216 - 8388608 AS tick
FROM (
    SELECT *,
           [words[1] >= '8', words[2] >= '8', false, false] AS negative,
           list_transform([1, 2, 3, 4], lambda i: list_reduce(
               list_transform(
                   string_split('0' || ltrim(CASE
                       WHEN negative[i]
                       THEN translate(words[i], '0123456789abcdef', 'fedcba9876543210')
                       ELSE words[i]
                   END, '0'), ''),
                   lambda digit: ('0x' || digit)::INT::BIGNUM),
               lambda n, digit:
                   n + n + n + n + n + n + n + n + n + n + n + n + n + n + n + n + digit
           )) AS numbers
    FROM swaps
)
