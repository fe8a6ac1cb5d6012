-- The source's tables, each with every other table that it refers to, or with null.
WITH source_tables AS (
    SELECT DISTINCT [schema_name, table_name] AS name FROM catalog_columns WHERE side = 'source'
)
SELECT DISTINCT t.name, p.name AS parent
FROM source_tables t
LEFT JOIN catalog_constraints c
  ON side = 'source' AND constraint_type = 'R' AND [schema_name, table_name] = t.name
LEFT JOIN source_tables p ON p.name = [ref_schema, ref_table] AND p.name != t.name
