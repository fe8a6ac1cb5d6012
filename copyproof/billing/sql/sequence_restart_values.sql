WITH used(pair, key_column, max_source, max_target, max_feed, max_referenced) AS (
    SELECT 'accounts', 'account_id', (SELECT max(account_id) FROM src_accounts),
           (SELECT max(account_id) FROM tgt_accounts), (SELECT max(account_id) FROM invoice_changes),
           (SELECT max(parent_id) FROM (
               SELECT parent_id FROM src_accounts UNION ALL SELECT parent_id FROM tgt_accounts
               UNION ALL SELECT account_id FROM src_invoices UNION ALL SELECT account_id FROM tgt_invoices
               UNION ALL SELECT account_id FROM src_charges UNION ALL SELECT account_id FROM tgt_charges))
    UNION ALL
    SELECT 'invoices', 'invoice_id', (SELECT max(invoice_id) FROM src_invoices),
           (SELECT max(invoice_id) FROM tgt_invoices), (SELECT max(invoice_id) FROM invoice_changes),
           greatest((SELECT max(invoice_id) FROM src_charges), (SELECT max(invoice_id) FROM tgt_charges))
    UNION ALL
    SELECT 'charges', 'invoice_id', (SELECT max(invoice_id) FROM src_charges),
           (SELECT max(invoice_id) FROM tgt_charges), (SELECT max(invoice_id) FROM invoice_changes), NULL
    UNION ALL
    SELECT 'charges', 'line_no', (SELECT max(line_no) FROM src_charges),
           (SELECT max(line_no) FROM tgt_charges), NULL, NULL
)
SELECT *, try_cast(
    greatest(0, max_source, max_target, max_feed, max_referenced)::HUGEINT + 1 AS BIGINT
) AS next_value
FROM used
