-- uses: stored_cells
-- Holds for tables with at least one row.
WITH source_values AS (
    SELECT DISTINCT pair, column_name, type, value FROM stored_cells WHERE side = 'source'
), parents (pair, column_name, type) AS (
    VALUES ('tariffs', 'tariff_code', 'VARCHAR'), ('accounts', 'account_id', 'BIGINT'),
           ('invoices', 'invoice_id', 'BIGINT')
)
SELECT c.pair AS child_pair, c.column_name AS child_column, p.pair AS parent_pair,
       count(c.value) AS child_values, count(k.value) AS found_values,
       child_values > 0 AND found_values >= 0.99 * child_values AS suggested
FROM source_values c
JOIN parents p ON p.type = c.type AND (p.pair != c.pair OR p.column_name != c.column_name)
LEFT JOIN source_values k ON k.pair = p.pair AND k.column_name = p.column_name AND k.value = c.value
GROUP BY 1, 2, 3
