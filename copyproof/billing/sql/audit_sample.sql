-- uses: hashed_rows
WITH chosen AS (
    FROM hashed_rows WHERE pair = 'invoices' AND side = 'source'
    QUALIFY row_number() OVER (PARTITION BY texts[3], texts[4] ORDER BY md5(row_key), key_order) <= 10
)
SELECT s.row_key::BIGINT AS invoice_id, s.texts[3] AS status_text, s.texts[4] AS currency_text,
       s.canonical_row AS source_row, min(t.canonical_row) AS target_row,
       count(t.row_key) AS rows_target, rows_target = 1 AND source_row = target_row AS intact
FROM chosen s
LEFT JOIN hashed_rows t ON t.pair = s.pair AND t.side = 'target' AND t.row_key = s.row_key
GROUP BY 1, 2, 3, 4
