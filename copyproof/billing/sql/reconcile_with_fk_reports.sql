-- uses: manifest_chunks, fk_orphans
SELECT report, line_no, side, subject, chunk_id, chunk_sum, row_count, other_sum, other_count
FROM (
    SELECT 'recon_summary' AS report, line_no, unnest(['source', 'target']) AS side,
           unnest([source_table, target_table]) AS subject,
           unnest([rows_source, rows_target]) AS row_count
    FROM manifest_entries
    UNION ALL BY NAME
    SELECT 'recon_chunks' AS report, line_no, unnest(['source', 'target']) AS side,
           unnest([source_table, target_table]) AS subject, chunk_id,
           unnest([sum_source, sum_target]) AS chunk_sum,
           unnest([size_source, size_target]) AS row_count
    FROM manifest_entries JOIN manifest_chunks USING (line_no)
    UNION ALL BY NAME
    SELECT 'mismatched_chunks' AS report, line_no, source_table AS subject, chunk_id,
           sum_source AS chunk_sum, size_source AS row_count,
           sum_target AS other_sum, size_target AS other_count
    FROM manifest_entries JOIN manifest_chunks USING (line_no) WHERE differs
    UNION ALL BY NAME
    SELECT 'missing_tables' AS report, line_no, source_table AS subject
    FROM manifest_entries WHERE rows_source IS NULL
    UNION ALL BY NAME
    SELECT 'fk_orphans_billing' AS report, fk_name AS subject, orphan_rows AS row_count FROM fk_orphans
) WHERE side IS NULL OR row_count IS NOT NULL
