-- uses: compare_chunks, key_statuses
SELECT pair, chunk_id,
       arg_min(row_key, key_order) FILTER (side = 'source') AS first_key,
       arg_max(row_key, key_order) FILTER (side = 'source') AS last_key,
       count(status) FILTER (side = 'source') AS bad_source_rows,
       count(status) FILTER (side = 'target') AS bad_target_rows,
       if(count(status) = 0, 'shifted', 'data') AS cause
FROM chunked_rows JOIN key_statuses USING (pair, row_key)
SEMI JOIN compare_chunks USING (pair, chunk_id)
GROUP BY pair, chunk_id
