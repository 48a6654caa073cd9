-- uses: hops
SELECT tx_hash, hops, pool_path,
       CASE WHEN unresolved THEN 'unresolved' WHEN broken THEN 'split'
            WHEN first_sold = last_bought THEN 'cycle' ELSE 'chain'
       END AS shape,
       if(shape IN ('cycle', 'chain'), first_sold, NULL) AS sold_token,
       if(shape IN ('cycle', 'chain'), last_bought, NULL) AS bought_token
FROM (
    SELECT tx_hash, count(*)::INT AS hops,
           string_agg(lower(contract), '>' ORDER BY log_index) AS pool_path,
           bool_or(sold IS NULL OR bought IS NULL) AS unresolved,
           bool_or(sold <> bought_before) AS broken,
           arg_min(sold, log_index) AS first_sold, arg_max(bought, log_index) AS last_bought
    FROM (
        SELECT *, lower(if(protocol = 'Curve', input_token, output_token)) AS sold,
               lower(if(protocol = 'Curve', output_token, input_token)) AS bought,
               lag(bought) OVER (PARTITION BY tx_hash ORDER BY log_index) AS bought_before
        FROM hops
    )
    GROUP BY tx_hash
)
