-- uses: hashed_rows
SELECT canonical_row, count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target
FROM hashed_rows WHERE pair = 'charges' GROUP BY canonical_row HAVING rows_source != rows_target
