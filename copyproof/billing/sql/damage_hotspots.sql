-- uses: row_diff
WITH described AS (
    SELECT coalesce(account_id::VARCHAR, '∅') AS account_text,
           coalesce(regexp_replace(rtrim(s.status, ' '), '([\\|∅])', '\\\1', 'g'), '∅') AS status_text,
           coalesce(regexp_replace(rtrim(currency, ' '), '([\\|∅])', '\\\1', 'g'), '∅') AS currency_text,
           date_trunc('month', issued_at)::DATE AS issue_month, updated_at::DATE AS update_day,
           row_key IS NOT NULL AS damaged
    FROM src_invoices s LEFT JOIN row_diff ON pair = 'invoices' AND row_key = invoice_id::VARCHAR
), hot AS (
    SELECT * FROM (
        SELECT account_text, status_text, currency_text, issue_month, update_day,
               count(*) AS row_count, count(*) FILTER (damaged) AS damaged_rows,
               grouping(account_text, status_text, currency_text, issue_month, update_day) AS unfixed
        FROM described GROUP BY CUBE (account_text, status_text, currency_text, issue_month, update_day)
    ), (SELECT count(*) AS all_rows, count(*) FILTER (damaged) AS all_damaged FROM described)
    WHERE unfixed < 31 AND damaged_rows >= 5 AND damaged_rows * all_rows >= 3 * all_damaged * row_count
)
SELECT * EXCLUDE (unfixed, all_rows, all_damaged),
       damaged_rows / row_count / (all_damaged / all_rows) AS lift
FROM hot h
WHERE NOT EXISTS (
    FROM hot s
    WHERE s.unfixed != h.unfixed AND s.unfixed & h.unfixed = h.unfixed
      AND (s.unfixed & 16 > 0 OR s.account_text = h.account_text)
      AND (s.unfixed & 8 > 0 OR s.status_text = h.status_text)
      AND (s.unfixed & 4 > 0 OR s.currency_text = h.currency_text)
      AND (s.unfixed & 2 > 0 OR s.issue_month IS NOT DISTINCT FROM h.issue_month)
      AND (s.unfixed & 1 > 0 OR s.update_day IS NOT DISTINCT FROM h.update_day)
)
