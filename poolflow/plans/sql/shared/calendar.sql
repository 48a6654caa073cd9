-- uses: head
-- The days of 2025 with their first block, as observed and as estimated from the head.
SELECT swap_date,
       (SELECT min(block_number) FROM block_headers WHERE epoch(block_time) >= epoch(swap_date))
           AS observed_start,
       (SELECT head_block + floor((epoch(swap_date) - epoch(head_time)) / 12)::BIGINT FROM head)
           AS estimated_start
FROM (SELECT DATE '2025-01-01' + range::INT AS swap_date FROM range(365))
