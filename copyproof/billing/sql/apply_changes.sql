-- uses: latest_changes
SELECT *, 'copy' AS origin FROM tgt_invoices ANTI JOIN latest_changes USING (invoice_id)
UNION ALL
SELECT invoice_id, account_id, status, currency, amount, fx_rate, issued_at, due_on, memo,
       row_version, updated_at, 'feed'
FROM latest_changes WHERE op != 'D'
