-- uses: column_rules
WITH firsts AS (
    SELECT *, lower(column_name) AS name FROM ruled_columns
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY side, schema_name, table_name, lower(column_name))
), copied AS (
    SELECT source_schema, source_table FROM column_rules WHERE target_rules IS NOT NULL
), s AS (
    FROM copied JOIN firsts
      ON side = 'source' AND schema_name = source_schema AND table_name = source_table
), t AS (
    FROM copied JOIN firsts
      ON side = 'target' AND schema_name = lower(source_schema) AND table_name = lower(source_table)
)
SELECT * FROM (
    SELECT source_schema, source_table, name AS column_name, unnest(CASE
        WHEN t.side IS NULL THEN ['missing']
        WHEN s.side IS NULL THEN ['extra']
        ELSE [if(s.place != t.place, 'moved', NULL), if(s.rule != t.rule, 'retyped', NULL),
              if(coalesce(s.max_length, 1e18) > t.max_length, 'narrowed', NULL),
              if(s.is_nullable != t.is_nullable, 'nullability', NULL)] END) AS finding
    FROM s FULL JOIN t USING (source_schema, source_table, name)
) WHERE finding IS NOT NULL
