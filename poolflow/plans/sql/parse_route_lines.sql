-- uses: valid_lines
FROM valid_lines
