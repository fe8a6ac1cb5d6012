-- uses: named_constraints
SELECT schema_name AS child_schema, table_name AS child_table, constraint_name AS fk_name,
       ref_schema AS parent_schema, ref_table AS parent_table,
       key_columns AS child_columns, ref_columns AS parent_columns
FROM named_constraints
WHERE side = 'target' AND constraint_type = 'f' AND len(key_columns) = len(ref_columns)
