-- uses: hash_chunk_totals
SELECT chunk_id, rows_source AS rows_expected, chunk_sum_source AS sum_expected,
       rows_target AS rows_loaded, chunk_sum_target AS sum_loaded,
       CASE WHEN rows_target < rows_source THEN 'short' WHEN rows_target > rows_source THEN 'over'
            WHEN chunk_sum_source = chunk_sum_target THEN 'complete' ELSE 'damaged' END AS state
FROM hash_chunk_totals WHERE pair = 'charges'
