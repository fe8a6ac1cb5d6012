-- uses: manifest_entries, hashed_rows
SELECT line_no, chunk_id,
       sum(row_hash) FILTER (side = 'source')::BIGINT AS sum_source,
       sum(row_hash) FILTER (side = 'target')::BIGINT AS sum_target,
       nullif(count(*) FILTER (side = 'source'), 0) AS size_source,
       nullif(count(*) FILTER (side = 'target'), 0) AS size_target,
       (sum_source = sum_target AND size_source = size_target) IS NOT TRUE AS differs
FROM (
    SELECT line_no, side, row_hash, ntile(chunks) OVER (
        PARTITION BY line_no, side ORDER BY orders[list_position(names, lower(key_column))], row_hash
    ) AS chunk_id
    FROM manifest_entries JOIN hashed_rows ON pair = if(side = 'source', source_pair, target_pair)
    WHERE rows_source IS NOT NULL AND list_contains(names, lower(key_column))
) GROUP BY line_no, chunk_id
