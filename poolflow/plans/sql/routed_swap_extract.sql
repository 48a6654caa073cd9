-- uses: hops
FROM hops WHERE input_token IS NOT NULL AND output_token IS NOT NULL
