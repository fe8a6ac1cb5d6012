WITH s AS (
    SELECT invoice_id, coalesce(sum(amount), 0) - (
        SELECT coalesce(sum(amount), 0) FROM src_charges c WHERE c.invoice_id = i.invoice_id
    ) AS gap FROM src_invoices i GROUP BY invoice_id
), t AS (
    SELECT invoice_id, coalesce(sum(amount), 0) - (
        SELECT coalesce(sum(amount), 0) FROM tgt_charges c WHERE c.invoice_id = i.invoice_id
    ) AS gap FROM tgt_invoices i GROUP BY invoice_id
)
SELECT invoice_id, s.gap::DECIMAL(38, 4) AS gap_source, t.gap AS gap_target,
       CASE WHEN s.gap = t.gap THEN 'inherited' WHEN s.gap = 0 THEN 'introduced'
            ELSE 'altered' END AS finding
FROM s JOIN t USING (invoice_id) WHERE s.gap != 0 OR t.gap != 0
