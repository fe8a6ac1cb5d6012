-- uses: named_constraints
SELECT schema_name AS source_schema, table_name AS source_table,
       lower(schema_name) AS target_schema, lower(table_name) AS target_table,
       arg_min(key_columns, constraint_name) AS key_columns, 100 AS chunks
FROM named_constraints c
WHERE side = 'source' AND constraint_type = 'P' AND c.key_columns IS NOT NULL
GROUP BY schema_name, table_name
