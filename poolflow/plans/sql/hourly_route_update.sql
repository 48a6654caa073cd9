-- uses: hops, head
SELECT current_block, frame, node1, node2, contract, count(*) AS swap_count, log_lines,
       greatest(1, log_lines // 50) AS min_txns
FROM (
    SELECT *, least(input_token, output_token) AS node1,
           greatest(input_token, output_token) AS node2,
           count(*) OVER (PARTITION BY current_block, frame) AS log_lines,
           count(*) OVER (PARTITION BY current_block, frame, contract) AS contract_lines
    FROM hops
    SEMI JOIN (
        FROM raw_logs JOIN chain_config ON kind = 'aggregator' AND hex_value = lower(address)
    ) USING (tx_hash, block_number)
    JOIN (SELECT head_block - 300 * unnest(range(6)) AS current_block FROM head)
        ON block_number <= current_block
    JOIN (VALUES ('1D', 7200), ('3D', 21600), ('1W', 50400), ('3W', 151200), ('1M', 302400))
        AS frames(frame, span) ON block_number >= current_block - span
    WHERE input_token IS NOT NULL AND output_token IS NOT NULL
)
WHERE contract_lines >= log_lines // 50 AND node1 <> node2
GROUP BY ALL
