-- uses: hashed_rows, latest_changes
SELECT row_key, canonical_row, row_hash FROM hashed_rows ANTI JOIN latest_changes USING (row_key)
WHERE pair = 'invoices' AND side = 'target'
UNION ALL SELECT row_key, image, image_hash FROM latest_changes WHERE op != 'D'
