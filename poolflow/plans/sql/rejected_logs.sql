-- uses: logs
SELECT *
FROM (
    SELECT tx_hash, log_index, block_number, pool_address,
           CASE WHEN len(topics) < 3 OR NOT good_topics THEN 'bad_topics'
                WHEN payload IS NULL THEN 'no_payload'
                WHEN NOT good_payload THEN 'bad_payload'
                WHEN len(words) < 5 THEN 'short_payload'
                WHEN block_number NOT IN (SELECT block_number FROM block_headers) THEN 'no_header'
           END AS reason
    FROM logs
    WHERE event = 'v3_swap'
)
WHERE reason IS NOT NULL
