-- uses: ruled_columns
WITH rules AS (
    SELECT side, schema_name, table_name, list(rule ORDER BY ordinal) AS rules
    FROM ruled_columns GROUP BY ALL
)
SELECT s.schema_name AS source_schema, s.table_name AS source_table, s.rules AS source_rules,
       t.rules AS target_rules, s.rules IS NOT DISTINCT FROM t.rules AS comparable
FROM rules s
LEFT JOIN rules t
  ON t.side = 'target' AND t.schema_name = lower(s.schema_name) AND t.table_name = lower(s.table_name)
WHERE s.side = 'source'
