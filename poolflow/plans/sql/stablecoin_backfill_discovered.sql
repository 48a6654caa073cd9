-- uses: swaps, calendar, stable_creations, watched
WITH days AS (FROM calendar WHERE swap_date BETWEEN '2025-03-02' AND '2025-06-01')
SELECT swap_date, tx_hash, log_index, block_number, pool_address
FROM days JOIN swaps ON block_number BETWEEN estimated_start AND estimated_start + 7199
WHERE pool_address IN (
    FROM watched
    UNION
    SELECT pool_address FROM stable_creations
    WHERE block_number BETWEEN (SELECT min(estimated_start) - 1000000 FROM days)
                           AND (SELECT max(estimated_start) + 7199 FROM days))
