-- Each log once, with its event, its words and its shape.
SELECT *,
       good_topics AND good_payload AND CASE event
           WHEN 'v3_swap' THEN len(topics) >= 3 AND len(words) >= 5
           WHEN 'v2_swap' THEN len(topics) >= 3 AND len(words) >= 4
           WHEN 'curve_swap' THEN len(topics) >= 2 AND len(words) >= 2
           WHEN 'v4_swap' THEN len(topics) >= 3 AND len(words) >= 6
           WHEN 'pool_created' THEN len(topics) - 1 + len(words) >= 5
       END AS well_formed
FROM (
    SELECT l.*, lower(address) AS pool_address, c.setting AS event,
           regexp_extract_all(lower(payload[3:]), '.{64}') AS words,
           len(list_filter(topics, lambda t: regexp_full_match(t, '0[xX][0-9a-fA-F]{64}')))
               = len(topics) AS good_topics,
           regexp_full_match(payload, '0[xX]([0-9a-fA-F]{64})*') AS good_payload
    FROM (SELECT DISTINCT * FROM raw_logs) l
    LEFT JOIN chain_config c ON c.kind = 'event' AND c.hex_value = lower(l.topics[1])
)
