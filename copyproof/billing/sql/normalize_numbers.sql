-- uses: hashed_rows
SELECT side, texts[1] AS invoice_id, texts[2] AS line_no, texts[3] AS account_id,
       stored[4] AS tariff_code, texts[5] AS quantity, texts[6] AS amount, texts[7] AS tax_rate,
       stored[8]::DATE AS service_on
FROM hashed_rows WHERE pair = 'charges'
