-- uses: range_chunk_compare
SELECT chunk_id, rows_target AS rows_removed, rows_source AS rows_after,
       chunk_sum_source AS chunk_sum_after
FROM range_chunk_compare WHERE pair = 'charges' AND verdict = 'DIFF'
