-- uses: discover_tables, pair_results
-- Holds as long as the catalog declares the usual keys for the four stored tables.
SELECT source_table, rows_source, rows_target, checksum_source, checksum_target, mismatched_chunks,
       coalesce(status, 'MISSING') AS status
FROM discover_tables LEFT JOIN pair_results ON pair = target_table
WHERE source_schema = 'BILLING'
