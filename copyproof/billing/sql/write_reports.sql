-- uses: row_counts, pair_results
SELECT 'recon_summary' AS report, count(*) AS row_count FROM row_counts
UNION ALL SELECT 'recon_chunks', count(*) FROM chunk_checksums
UNION ALL SELECT 'mismatched_chunks', count(*) FROM compare_chunks
UNION ALL SELECT 'missing_tables', 0
UNION ALL SELECT 'pair_results', count(*) FROM pair_results
