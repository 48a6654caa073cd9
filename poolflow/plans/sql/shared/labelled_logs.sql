-- uses: logs, settings, routed_hashes
SELECT logs.*, tx_hash IN (FROM routed_hashes) AS routed,
       CASE WHEN event = 'v3_swap' THEN 'Uniswap V3'
            WHEN event = 'v2_swap' THEN 'Uniswap V2'
            WHEN event = 'curve_swap' THEN 'Curve'
            WHEN event = 'v4_swap' AND pool_address = (SELECT v4_manager FROM settings)
            THEN 'Uniswap V4'
       END AS protocol
FROM logs
