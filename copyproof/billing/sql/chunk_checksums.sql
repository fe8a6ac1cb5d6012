-- uses: chunked_rows
SELECT pair, side, chunk_id, sum(row_hash)::BIGINT AS chunk_sum, count(*) AS rows_in_chunk
FROM chunked_rows GROUP BY ALL
