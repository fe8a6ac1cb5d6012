-- uses: compare_counts
SELECT pair, unnest(['source', 'target']) AS side, unnest([rows_source, rows_target]) AS rows_exact
FROM compare_counts
