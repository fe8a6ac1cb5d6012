-- uses: chunk_checksums
SELECT pair, chunk_id, s.chunk_sum AS chunk_sum_source, t.chunk_sum AS chunk_sum_target,
       s.rows_in_chunk AS rows_source, t.rows_in_chunk AS rows_target
FROM (FROM chunk_checksums WHERE side = 'source') s
FULL JOIN (FROM chunk_checksums WHERE side = 'target') t USING (pair, chunk_id)
WHERE s.chunk_sum IS DISTINCT FROM t.chunk_sum OR s.rows_in_chunk IS DISTINCT FROM t.rows_in_chunk
