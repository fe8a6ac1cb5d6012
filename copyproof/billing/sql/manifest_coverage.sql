-- uses: parse_manifest
WITH source_columns AS (
    SELECT lower(schema_name) AS source_schema, lower(table_name) AS source_table,
           lower(column_name) AS name,
           EXISTS (FROM catalog_constraints k
                   WHERE k.side = 'source' AND constraint_type IN ('P', 'U')
                     AND lower(k.schema_name) = lower(c.schema_name)
                     AND lower(k.table_name) = lower(c.table_name)
                     AND key_ordinals = [c.ordinal]) AS is_unique
    FROM catalog_columns c WHERE side = 'source'
), known AS (
    SELECT source_schema, source_table, list(name) AS names, list(name) FILTER (is_unique) AS keys
    FROM source_columns GROUP BY ALL
), listed AS (
    SELECT lower(source_schema) AS source_schema, lower(source_table) AS source_table,
           count(*) AS listings, first(lower(key_column) ORDER BY manifest, line_no) AS key_column
    FROM parse_manifest WHERE status = 'ok' GROUP BY 1, 2
)
SELECT source_schema, source_table, coalesce(listings, 0) AS entries, key_column,
       CASE WHEN listings IS NULL THEN 'unlisted' WHEN names IS NULL THEN 'unknown_table'
            WHEN NOT list_contains(names, key_column) THEN 'unknown_key'
            WHEN list_contains(keys, key_column) THEN 'ok' ELSE 'key_not_unique' END AS finding
FROM known FULL JOIN listed USING (source_schema, source_table)
