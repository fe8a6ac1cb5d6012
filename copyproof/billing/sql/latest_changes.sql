-- uses: valid_changes
SELECT *, invoice_id::VARCHAR AS row_key FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1
