-- uses: labelled_logs, blocks
SELECT block_date AS swap_date, protocol, count(*) AS swap_count,
       count(*) FILTER (routed) AS routed_swaps,
       count(DISTINCT tx_hash) FILTER (routed) AS routed_transactions,
       routed_swaps / swap_count AS routed_share
FROM labelled_logs JOIN blocks USING (block_number)
WHERE well_formed AND protocol IS NOT NULL
GROUP BY block_date, protocol
