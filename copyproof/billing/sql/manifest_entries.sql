-- uses: parse_manifest, compare_counts
-- The usable entries of the billing manifest, with the counts of those whose tables are stored.
SELECT m.*, s.pair AS source_pair, t.pair AS target_pair,
       if(t.pair IS NULL, NULL, s.rows_source) AS rows_source,
       if(s.pair IS NULL, NULL, t.rows_target) AS rows_target
FROM parse_manifest m
LEFT JOIN compare_counts s ON lower(source_schema) = 'billing' AND s.pair = lower(source_table)
LEFT JOIN compare_counts t ON lower(target_schema) = 'billing' AND t.pair = target_table
WHERE manifest = 'billing' AND status = 'ok'
