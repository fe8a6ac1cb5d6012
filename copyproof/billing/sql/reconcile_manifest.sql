-- uses: manifest_chunks
WITH totals AS (
    SELECT line_no, sum(sum_source) AS sum_source, sum(sum_target) AS sum_target,
           count(*) FILTER (differs) AS differing
    FROM manifest_chunks GROUP BY line_no
), stored_columns AS (
    SELECT 'tariffs' AS pair, column_name FROM (DESCRIBE src_tariffs)
    UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE src_accounts)
    UNION ALL SELECT 'invoices', column_name FROM (DESCRIBE src_invoices)
    UNION ALL SELECT 'charges', column_name FROM (DESCRIBE src_charges)
), entries AS (
    SELECT *, rows_source IS NOT NULL AND column_name IS NOT NULL AS checked
    FROM manifest_entries
    LEFT JOIN stored_columns ON pair = source_pair AND column_name = lower(key_column)
)
SELECT line_no, source_table, target_table, chunks, rows_source, rows_target,
       if(checked, coalesce(sum_source, 0), NULL)::BIGINT AS checksum_source,
       if(checked, coalesce(sum_target, 0), NULL)::BIGINT AS checksum_target,
       if(checked, coalesce(differing, 0), NULL) AS mismatched_chunks,
       CASE WHEN rows_source IS NULL THEN 'MISSING' WHEN NOT checked THEN 'ERROR'
            WHEN differing > 0 THEN 'DIFF' ELSE 'MATCH' END AS status
FROM entries LEFT JOIN totals USING (line_no)
