-- uses: matched_cells
WITH cells AS (
    SELECT *, if(source_text = '', '∅', source_text) AS s, if(target_text = '', '∅', target_text) AS t,
           abs(try_cast(s AS DECIMAL(38, 9)) - try_cast(t AS DECIMAL(38, 9))) AS distance
    FROM matched_cells WHERE pair = 'invoices' AND column_name NOT IN ('row_version', 'updated_at')
)
SELECT row_key::BIGINT AS invoice_id, list(column_name ORDER BY place) AS differing_columns
FROM cells
WHERE s != t AND (CASE column_name
    WHEN 'amount' THEN distance <= 0.01
    WHEN 'fx_rate' THEN distance <= 0.000001
    WHEN 'issued_at'
        THEN abs(epoch_ms(try_cast(s AS TIMESTAMP)) - epoch_ms(try_cast(t AS TIMESTAMP))) <= 1000
    WHEN 'status' THEN lower(s) = lower(t) END) IS NOT TRUE
GROUP BY row_key
