-- uses: valid_lines
SELECT DISTINCT tx_hash, contract, input_token, output_token, block_number FROM valid_lines
