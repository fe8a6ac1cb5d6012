SELECT * FROM src_invoices
