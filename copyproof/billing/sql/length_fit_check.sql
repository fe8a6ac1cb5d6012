-- uses: stored_cells
WITH text_columns AS (
    SELECT 'tariffs' AS pair, column_name, column_type FROM (DESCRIBE src_tariffs)
    UNION ALL SELECT 'accounts', column_name, column_type FROM (DESCRIBE src_accounts)
    UNION ALL SELECT 'invoices', column_name, column_type FROM (DESCRIBE src_invoices)
    UNION ALL SELECT 'charges', column_name, column_type FROM (DESCRIBE src_charges)
), limits AS (
    SELECT table_name AS pair, column_name, min(max_length) AS max_length FROM catalog_columns
    WHERE side = 'target' AND schema_name = 'billing' AND max_length IS NOT NULL GROUP BY ALL
)
SELECT pair, column_name, max_length, max(length(rtrim(value, ' ')))::INTEGER AS longest,
       count(*) FILTER (length(rtrim(value, ' ')) > max_length) AS rows_too_long
FROM limits JOIN text_columns USING (pair, column_name)
LEFT JOIN (FROM stored_cells WHERE side = 'source') USING (pair, column_name)
WHERE column_type = 'VARCHAR' GROUP BY ALL
