-- uses: logs, settings, stablecoins
SELECT block_number, log_index, tx_hash, '0x' || fields[1][-40:] AS token0,
       '0x' || fields[2][-40:] AS token1, '0x' || fields[5][-40:] AS pool_address
FROM (
    SELECT block_number, log_index, tx_hash,
           list_transform(topics[2:], lambda t: lower(t)) || words AS fields
    FROM logs
    WHERE event = 'pool_created' AND well_formed AND pool_address = (SELECT factory FROM settings)
)
WHERE token0 IN (FROM stablecoins) AND token1 IN (FROM stablecoins)
