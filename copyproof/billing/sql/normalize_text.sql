-- uses: hashed_rows
SELECT side, stored[1]::BIGINT AS account_id, texts[3] AS account_name, texts[4] AS email,
       texts[5] AS zone_code, texts[8] AS active, texts[9] AS ext_ref, texts[10] AS plan_codes,
       texts[11] AS settings, texts[12] AS notes
FROM hashed_rows WHERE pair = 'accounts'
