-- uses: named_constraints, stored_rows
-- Holds for tables with at least one row.
WITH rules AS (
    SELECT table_name, if(constraint_type = 'p', 'primary', 'unique') AS kind, key_columns
    FROM named_constraints
    WHERE side = 'target' AND schema_name = 'billing' AND constraint_type IN ('p', 'u')
      AND key_columns IS NOT NULL
    UNION
    SELECT table_name, 'not_null', [column_name] FROM catalog_columns
    WHERE side = 'target' AND schema_name = 'billing' AND NOT is_nullable
), counted AS (
    SELECT rules.*, [stored[list_position(names, c)] FOR c IN key_columns] AS value,
           nullif(count(pair), 0) AS size
    FROM rules LEFT JOIN stored_rows ON side = 'target' AND pair = table_name GROUP BY ALL
)
SELECT table_name, kind, array_to_string(key_columns, ',') AS column_names, sum(size * if(
    list_count(value) < len(value), kind != 'unique', kind != 'not_null' AND size > 1
)::INTEGER)::BIGINT AS violating_rows
FROM counted GROUP BY ALL
