-- uses: parse_manifest, compare_counts, hashed_rows
WITH stored_columns AS (
    SELECT 'tariffs' AS pair, column_name FROM (DESCRIBE src_tariffs)
    UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE src_accounts)
    UNION ALL SELECT 'invoices', column_name FROM (DESCRIBE src_invoices)
    UNION ALL SELECT 'charges', column_name FROM (DESCRIBE src_charges)
), named AS (
    SELECT line_no, side, chunks, lower(key_column) AS key_name,
           if(side = 'source', source_schema, 'cutover') AS schema_name,
           if(side = 'source', source_table, target_table) AS table_name,
           CASE WHEN side = 'target' THEN target_table
                WHEN lower(source_schema) = 'billing' THEN lower(source_table) END AS pair
    FROM parse_manifest, (VALUES ('source'), ('target')) AS sides(side)
    WHERE manifest = 'billing' AND status = 'ok'
), opened AS (
    SELECT n.*, if(side = 'source', rows_source, rows_target) AS stored_rows,
           CASE WHEN count(rows_source) OVER entry < 2 THEN 'MISSING'
                WHEN count(column_name) OVER entry < 2 THEN 'ERROR' END AS failure
    FROM named n
    LEFT JOIN compare_counts USING (pair)
    LEFT JOIN stored_columns c ON c.pair = n.pair AND column_name = key_name
    WINDOW entry AS (PARTITION BY line_no)
), sums AS (
    SELECT line_no, side, chunk_id, sum(row_hash)::BIGINT AS chunk_sum, count(*) AS rows_in_chunk
    FROM (
        SELECT line_no, side, row_hash, ntile(chunks) OVER (
            PARTITION BY line_no, side
            ORDER BY nullif(texts[list_position(names, key_name)], '∅') NULLS LAST, row_hash
        ) AS chunk_id
        FROM opened JOIN hashed_rows USING (pair, side) WHERE failure IS NULL
    ) GROUP BY ALL
), differing AS (
    SELECT line_no FROM sums GROUP BY line_no, chunk_id, chunk_sum, rows_in_chunk HAVING count(*) = 1
)
SELECT line_no, side, schema_name, table_name,
       coalesce(failure, if(line_no IN (FROM differing), 'DIFF', 'MATCH')) AS status,
       if(failure = 'MISSING', NULL, stored_rows) AS rows_exact, chunk_id, chunk_sum, rows_in_chunk
FROM opened LEFT JOIN sums USING (line_no, side)
