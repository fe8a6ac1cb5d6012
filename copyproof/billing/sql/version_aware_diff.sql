-- uses: hashed_rows, change_images
WITH invoices AS (
    SELECT side, stored[1]::BIGINT AS invoice_id, stored[10]::INTEGER AS row_version, canonical_row
    FROM hashed_rows WHERE pair = 'invoices'
    UNION ALL SELECT 'feed', invoice_id, row_version, image FROM change_images WHERE op IN ('I', 'U')
), marked AS (
    SELECT invoice_id, row_version, CASE
        WHEN invoice_id IS NULL OR row_version IS NULL THEN 'unknown'
        WHEN canonical_row IN (SELECT canonical_row FROM invoices WHERE side = 'source') THEN 'current'
        WHEN canonical_row IN (SELECT canonical_row FROM invoices WHERE side = 'feed') THEN 'stale'
        WHEN EXISTS (FROM invoices o WHERE o.side != 'target'
                     AND o.invoice_id = t.invoice_id AND o.row_version = t.row_version) THEN 'corrupt'
        ELSE 'unknown' END AS verdict
    FROM invoices t WHERE side = 'target'
)
SELECT *, count(*) AS row_count FROM marked WHERE verdict != 'current' GROUP BY ALL
