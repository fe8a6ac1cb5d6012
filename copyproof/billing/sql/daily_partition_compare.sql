-- uses: hashed_rows
SELECT pair, stored[if(pair = 'invoices', 7, 8)]::TIMESTAMP::DATE AS partition_day,
       count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target,
       sum(if(side = 'source', row_hash, 0))::BIGINT AS checksum_source,
       sum(if(side = 'target', row_hash, 0))::BIGINT AS checksum_target,
       if(rows_source = rows_target AND checksum_source = checksum_target, 'MATCH', 'DIFF') AS verdict
FROM hashed_rows WHERE pair IN ('invoices', 'charges') GROUP BY 1, 2
