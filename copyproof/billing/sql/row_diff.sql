-- uses: key_statuses
SELECT pair, row_key, status, rows_source, rows_target FROM key_statuses WHERE status IS NOT NULL
