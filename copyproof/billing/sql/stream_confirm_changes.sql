-- uses: hashed_rows, latest_changes
SELECT invoice_id, change_id, CASE
    WHEN op = 'D' THEN if(count(canonical_row) > 0, 'not_deleted', NULL)
    WHEN bool_or(canonical_row = image) THEN NULL
    WHEN count(canonical_row) = 0 THEN 'absent'
    WHEN bool_and((stored[10]::INTEGER < row_version) IS TRUE) THEN 'behind'
    ELSE 'different' END AS state
FROM latest_changes
LEFT JOIN (FROM hashed_rows WHERE pair = 'invoices' AND side = 'target') USING (row_key)
GROUP BY invoice_id, change_id, op HAVING state IS NOT NULL
