-- uses: caught_up_rows
SELECT ('0x' || md5(row_key)[:3])::BIGINT + 1 AS chunk_id, sum(row_hash)::BIGINT AS chunk_sum,
       count(*) AS rows_in_chunk
FROM caught_up_rows GROUP BY 1
