-- uses: valid_changes
SELECT invoice_id, previous + 1 AS first_missing, row_version - 1 AS last_missing
FROM (
    SELECT *, lag(row_version) OVER (PARTITION BY invoice_id ORDER BY row_version) AS previous
    FROM valid_changes
) WHERE row_version::BIGINT - previous > 1
