-- uses: hashed_rows
SELECT side, stored[1]::BIGINT AS invoice_id, texts[7] AS issued_at, texts[8] AS due_on,
       texts[11] AS updated_at
FROM hashed_rows WHERE pair = 'invoices'
