-- uses: blocks, head
SELECT d.block_date, first_block, b.block_time AS first_block_time, estimated_block,
       estimated_block - first_block AS drift_blocks
FROM (
    SELECT day AS block_date,
           (SELECT min(block_number) FROM blocks WHERE block_date >= day) AS first_block,
           (SELECT head_block + floor((epoch(day) - epoch(head_time)) / 12)::BIGINT FROM head)
               AS estimated_block
    FROM (
        SELECT unnest(generate_series(min(block_date), max(block_date), INTERVAL 1 DAY))::DATE
            AS day
        FROM blocks
    )
) d
JOIN blocks b ON b.block_number = first_block
