-- uses: pair_results
SELECT pair, rows_source, rows_target,
       if(rows_source = rows_target, 'MATCH', 'DIFF') AS count_verdict,
       if(rows_source > 50000, 'SKIPPED', status) AS checksum_verdict,
       if(rows_source > 50000, NULL, mismatched_chunks) AS mismatched_chunks
FROM pair_results
