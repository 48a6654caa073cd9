SELECT DISTINCT tx_hash
FROM raw_logs
WHERE lower(address) IN (SELECT hex_value FROM chain_config WHERE kind = 'aggregator')
