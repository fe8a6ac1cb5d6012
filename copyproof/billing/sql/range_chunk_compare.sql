-- uses: hashed_rows
WITH source_rows AS (
    SELECT pair, side, row_key, key_order, row_hash,
           ntile(1000) OVER (PARTITION BY pair ORDER BY key_order, row_hash) AS chunk_id
    FROM hashed_rows WHERE side = 'source'
), placed AS (
    -- A target row goes with the next source row in key order, or else with the last.
    SELECT * EXCLUDE (chunk_id), coalesce(
        chunk_id,
        min(chunk_id) OVER (PARTITION BY pair ORDER BY key_order DESC),
        max(chunk_id) OVER (PARTITION BY pair),
        1) AS range_id
    FROM (
        FROM source_rows UNION ALL
        SELECT pair, side, row_key, key_order, row_hash, NULL FROM hashed_rows WHERE side = 'target'
    )
)
SELECT pair, range_id AS chunk_id, arg_max(row_key, key_order) FILTER (side = 'source') AS last_key,
       sum(if(side = 'source', row_hash, 0))::BIGINT AS chunk_sum_source,
       sum(if(side = 'target', row_hash, 0))::BIGINT AS chunk_sum_target,
       count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target,
       if(chunk_sum_source = chunk_sum_target AND rows_source = rows_target, 'MATCH', 'DIFF') AS verdict
FROM placed GROUP BY pair, range_id
