SELECT line_id, lower(regexp_replace(line_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS pool_address
FROM pool_list
