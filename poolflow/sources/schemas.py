"""Explicit schemas for the input tables. poolflow never uses schema inference."""

INPUT_SCHEMAS = {
    "chain_config": "setting string, kind string, hex_value string",
    "raw_logs": """
        block_number bigint, tx_hash string, log_index int, address string,
        topics array<string>, payload string""",
    "block_headers": "block_number bigint, block_time timestamp",
    "token_contracts": "token_address string, symbol string, token_name string, decimals int",
    "pool_contracts": """
        pool_address string, protocol string, token0 string, token1 string, fee int,
        coins array<string>, reserve0 string, reserve1 string, liquidity string,
        slot0 struct<sqrt_price_x96: string, tick: int>""",
    "pool_list": "line_id bigint, line_text string",
    "pools": """
        pool_address string, token0 string, token1 string, token0_symbol string,
        token1_symbol string, fee_tier int, pool_type string, created_at timestamp,
        updated_at timestamp""",
    "daily_metrics": """
        pool_address string, metric_date date, tx_count bigint, unique_users bigint,
        updated_at timestamp""",
    "stored_swaps": """
        swap_id bigint, block_number bigint, block_time timestamp, tx_hash string,
        pool_address string, sender string, recipient string, amount0 string, amount1 string""",
    "swap_files": """
        file_name string, block_number bigint, tx_hash string, pool_address string,
        swap_date date, log_index int""",
    "pool_info": """
        pool_address string, token0 string, token1 string, symbol0 string, symbol1 string,
        fee int, pool_name string""",
    "route_lines": "line_id bigint, folder string, line_text string",
}

# These tables are populated by previous runs, so they do not exist in a new deployment.
OPTIONAL_TABLES = ("pools", "daily_metrics", "stored_swaps", "swap_files", "pool_info")
