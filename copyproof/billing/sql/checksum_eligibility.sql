-- uses: compare_counts
SELECT *, rows_source <= 50000 AS eligible FROM compare_counts
