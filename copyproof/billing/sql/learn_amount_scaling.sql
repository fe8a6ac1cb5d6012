WITH points AS (
    SELECT rtrim(s.currency, ' ') AS currency, date_trunc('month', s.issued_at)::DATE AS issue_month,
           s.amount::DOUBLE AS x, t.amount::DOUBLE AS y
    FROM src_invoices s JOIN tgt_invoices t USING (invoice_id)
    QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
)
SELECT currency, issue_month, count(*) AS invoices, sum(x * y) / sum(x * x) AS factor,
       sum(x * y) ** 2 / nullif(sum(x * x) * sum(y * y), 0) AS explained
FROM points WHERE x != 0 AND y IS NOT NULL GROUP BY ALL
