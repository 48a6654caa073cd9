SELECT hex_value FROM chain_config WHERE kind = 'stablecoin'
