-- uses: hashed_rows
SELECT pair, row_key,
       count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target,
       CASE WHEN rows_target = 0 THEN 'missing' WHEN rows_source = 0 THEN 'extra'
            WHEN count(*) > 2 THEN 'duplicated'
            WHEN min(canonical_row) != max(canonical_row) THEN 'changed' END AS status
FROM hashed_rows GROUP BY pair, row_key
