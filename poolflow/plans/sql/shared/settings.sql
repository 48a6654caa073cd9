-- The single-valued settings as one row.
SELECT max(hex_value) FILTER (setting = 'weth') AS weth,
       max(hex_value) FILTER (setting = 'factory') AS factory,
       max(hex_value) FILTER (setting = 'v4_manager') AS v4_manager,
       max(hex_value) FILTER (setting = 'price_pool') AS price_pool
FROM chain_config
