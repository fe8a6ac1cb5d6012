-- uses: hashed_rows
SELECT pair, hash_chunk AS chunk_id,
       sum(if(side = 'source', row_hash, 0))::BIGINT AS chunk_sum_source,
       sum(if(side = 'target', row_hash, 0))::BIGINT AS chunk_sum_target,
       count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target
FROM hashed_rows GROUP BY ALL
