-- uses: hashed_rows, latest_changes
SELECT invoice_id, change_id, op = 'D' AS deleted, if(deleted, NULL, image_hash) AS row_hash,
       if(deleted, s.row_hash IS NULL, s.row_hash IS NOT DISTINCT FROM image_hash) AS in_sync
FROM latest_changes
LEFT JOIN (FROM hashed_rows WHERE pair = 'invoices' AND side = 'source') s USING (row_key)
