-- Constraints with column names for their ordinals; null for a list that is empty or unresolved.
WITH names AS (
    SELECT side, schema_name, table_name, map(list(ordinal), list(column_name)) AS by_ordinal
    FROM catalog_columns GROUP BY ALL
)
SELECT * EXCLUDE (own, referred),
       if(len(own) > 0 AND list_count(own) = len(own), own, NULL) AS key_columns,
       if(len(referred) > 0 AND list_count(referred) = len(referred), referred, NULL) AS ref_columns
FROM (
    SELECT c.*, [n.by_ordinal[o] FOR o IN key_ordinals] AS own,
           [p.by_ordinal[o] FOR o IN ref_ordinals] AS referred
    FROM catalog_constraints c
    LEFT JOIN names n USING (side, schema_name, table_name)
    LEFT JOIN names p ON p.side = c.side AND p.schema_name = ref_schema AND p.table_name = ref_table
)
