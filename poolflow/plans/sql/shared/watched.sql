SELECT DISTINCT hex_value AS pool_address FROM chain_config WHERE kind = 'watched_pool'
