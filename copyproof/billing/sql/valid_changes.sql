-- uses: change_images
SELECT * FROM change_images
WHERE op IN ('I', 'U', 'D') AND invoice_id IS NOT NULL AND row_version IS NOT NULL
