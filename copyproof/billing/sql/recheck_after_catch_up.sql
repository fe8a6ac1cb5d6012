-- uses: row_diff, caught_up_rows
WITH second_run AS (
    SELECT row_key, CASE
        WHEN bool_and(in_source) THEN 'missing' WHEN NOT bool_or(in_source) THEN 'extra'
        WHEN count(*) > 2 THEN 'duplicated'
        WHEN min(canonical_row) != max(canonical_row) THEN 'changed' END AS status_after
    FROM (
        SELECT row_key, canonical_row, true AS in_source FROM hashed_rows
        WHERE pair = 'invoices' AND side = 'source'
        UNION ALL SELECT row_key, canonical_row, false FROM caught_up_rows
    ) GROUP BY row_key HAVING status_after IS NOT NULL
)
SELECT row_key, status AS status_before, status_after,
       CASE WHEN status_after IS NULL THEN 'fixed' WHEN status IS NULL THEN 'new'
            ELSE 'open' END AS outcome
FROM (FROM row_diff WHERE pair = 'invoices') FULL JOIN second_run USING (row_key)
