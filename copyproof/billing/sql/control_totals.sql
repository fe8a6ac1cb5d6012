SELECT CASE grouping(currency, issue_month) WHEN 0 THEN 'month' WHEN 1 THEN 'currency' ELSE 'all' END
           AS total_level,
       currency, issue_month,
       count(*) FILTER (is_source) AS rows_source, count(*) FILTER (NOT is_source) AS rows_target,
       coalesce(sum(amount) FILTER (is_source), 0) AS amount_source,
       coalesce(sum(amount) FILTER (NOT is_source), 0) AS amount_target,
       amount_target - amount_source AS difference
FROM (
    SELECT is_source, amount, rtrim(currency, ' ') AS currency,
           date_trunc('month', issued_at)::DATE AS issue_month
    FROM (SELECT true AS is_source, * FROM src_invoices UNION ALL SELECT false, * FROM tgt_invoices)
) GROUP BY ROLLUP (currency, issue_month)
