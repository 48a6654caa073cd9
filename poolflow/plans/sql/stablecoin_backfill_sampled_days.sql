-- uses: swaps, calendar, stablecoins
SELECT swap_date, tx_hash, log_index, block_number, pool_address
FROM calendar JOIN swaps ON block_number BETWEEN observed_start AND observed_start + 7199
WHERE month(swap_date) <= 3 AND day(swap_date) IN (1, 15)
  AND pool_address IN (
      SELECT pool_address FROM pools WHERE pool_type = 'stablecoin'
      UNION
      SELECT pool_address FROM pool_contracts
      WHERE lower(token0) IN (FROM stablecoins) AND lower(token1) IN (FROM stablecoins))
