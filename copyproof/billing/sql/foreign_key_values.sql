-- Each value that a target row refers to, and whether the target and the source have that parent.
SELECT 'accounts_parent_fk' AS fk_name, parent_id::VARCHAR AS parent_key,
       EXISTS (FROM tgt_accounts p WHERE p.account_id = c.parent_id) AS in_target,
       EXISTS (FROM src_accounts p WHERE p.account_id = c.parent_id) AS in_source
FROM tgt_accounts c
UNION ALL
SELECT 'invoices_account_fk', account_id::VARCHAR,
       EXISTS (FROM tgt_accounts p WHERE p.account_id = c.account_id),
       EXISTS (FROM src_accounts p WHERE p.account_id = c.account_id)
FROM tgt_invoices c
UNION ALL
SELECT 'charges_account_fk', account_id::VARCHAR,
       EXISTS (FROM tgt_accounts p WHERE p.account_id = c.account_id),
       EXISTS (FROM src_accounts p WHERE p.account_id = c.account_id)
FROM tgt_charges c
UNION ALL
SELECT 'charges_invoice_fk', invoice_id || '|' || account_id,
       EXISTS (FROM tgt_invoices p WHERE p.invoice_id = c.invoice_id AND p.account_id = c.account_id),
       EXISTS (FROM src_invoices p WHERE p.invoice_id = c.invoice_id AND p.account_id = c.account_id)
FROM tgt_charges c
UNION ALL
SELECT 'charges_tariff_fk', tariff_code,
       EXISTS (FROM tgt_tariffs p WHERE p.tariff_code = c.tariff_code),
       EXISTS (FROM src_tariffs p WHERE p.tariff_code = c.tariff_code)
FROM tgt_charges c
