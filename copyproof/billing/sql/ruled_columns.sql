SELECT *, CASE
    WHEN side = 'source' AND data_type IN ('NUMBER', 'FLOAT') THEN 'number'
    WHEN side = 'source' AND (data_type = 'DATE' OR data_type LIKE 'TIMESTAMP%') THEN 'time'
    WHEN side = 'target'
     AND data_type IN ('numeric', 'integer', 'bigint', 'smallint', 'real', 'double precision')
        THEN 'number'
    WHEN side = 'target' AND (data_type = 'date' OR data_type LIKE '%timestamp%') THEN 'time'
    ELSE 'text' END AS rule,
    rank() OVER (PARTITION BY side, schema_name, table_name ORDER BY ordinal) AS place
FROM catalog_columns
