WITH charge_keys AS (
    SELECT 'source' AS side, invoice_id, line_no FROM src_charges
    UNION ALL SELECT 'target', invoice_id, line_no FROM tgt_charges
)
SELECT side, 'value' AS key_order, invoice_id, line_no,
       ntile(100) OVER (PARTITION BY side ORDER BY invoice_id, line_no) AS chunk_id
FROM charge_keys
UNION ALL
SELECT side, 'text', invoice_id, line_no,
       ntile(100) OVER (PARTITION BY side ORDER BY invoice_id::VARCHAR, line_no::VARCHAR)
FROM charge_keys
