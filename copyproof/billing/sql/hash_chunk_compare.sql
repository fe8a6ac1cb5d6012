-- uses: hash_chunk_totals
SELECT * FROM hash_chunk_totals
WHERE chunk_sum_source != chunk_sum_target OR rows_source != rows_target
