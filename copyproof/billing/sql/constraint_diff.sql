-- uses: named_constraints
WITH described AS (
    SELECT side, lower(schema_name) AS schema_name, lower(table_name) AS table_name,
           CASE WHEN constraint_type = if(side = 'source', 'P', 'p') THEN 'primary'
                WHEN constraint_type = if(side = 'source', 'U', 'u') THEN 'unique'
                WHEN constraint_type = if(side = 'source', 'R', 'f') THEN 'foreign' END AS kind,
           [lower(n) FOR n IN c.key_columns] AS key_columns,
           if(kind = 'foreign', lower(ref_schema), NULL) AS parent_schema,
           if(kind = 'foreign', lower(ref_table), NULL) AS parent_table,
           if(kind = 'foreign', [lower(n) FOR n IN ref_columns], NULL) AS parent_columns
    FROM named_constraints c
)
SELECT * EXCLUDE (side), min(side) AS only_on FROM described
WHERE key_columns IS NOT NULL AND (kind != 'foreign' OR parent_columns IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT side) = 1
