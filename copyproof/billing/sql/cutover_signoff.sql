-- uses: hashed_rows, caught_up_rows, apply_changes
WITH all_rows AS (
    SELECT pair, side, row_key, canonical_row FROM hashed_rows
    WHERE pair != 'invoices' OR side = 'source'
    UNION ALL SELECT 'invoices', 'target', row_key, canonical_row FROM caught_up_rows
), all_keys AS (
    SELECT pair, count(*) FILTER (side = 'source') AS s, count(*) FILTER (side = 'target') AS t,
           s != 1 OR t != 1 OR min(canonical_row) != max(canonical_row) AS bad
    FROM all_rows GROUP BY pair, row_key
), orphans(pair, new_orphans) AS (
    -- A reference is excused if the copy has its parent, or if it is broken in the source too.
    SELECT 'tariffs', 0::BIGINT
    UNION ALL SELECT 'accounts', count(*) FROM tgt_accounts c
    WHERE parent_id IS NOT NULL AND NOT EXISTS (
        FROM ((SELECT parent_id AS id FROM src_accounts EXCEPT SELECT account_id FROM src_accounts)
              UNION SELECT account_id FROM tgt_accounts) WHERE id = c.parent_id)
    UNION ALL SELECT 'invoices', count(*) FROM apply_changes c
    WHERE account_id IS NOT NULL AND NOT EXISTS (
        FROM ((SELECT account_id AS id FROM src_invoices EXCEPT SELECT account_id FROM src_accounts)
              UNION SELECT account_id FROM tgt_accounts) WHERE id = c.account_id)
    UNION ALL SELECT 'charges', count(*) FROM tgt_charges c
    WHERE account_id IS NOT NULL AND NOT EXISTS (
        FROM ((SELECT account_id AS id FROM src_charges EXCEPT SELECT account_id FROM src_accounts)
              UNION SELECT account_id FROM tgt_accounts) WHERE id = c.account_id)
    OR tariff_code IS NOT NULL AND NOT EXISTS (
        FROM ((SELECT tariff_code AS id FROM src_charges EXCEPT SELECT tariff_code FROM src_tariffs)
              UNION SELECT tariff_code FROM tgt_tariffs) WHERE id = c.tariff_code)
    OR invoice_id IS NOT NULL AND account_id IS NOT NULL AND NOT EXISTS (
        FROM ((SELECT invoice_id AS id, account_id AS billed FROM src_charges
               EXCEPT SELECT invoice_id, account_id FROM src_invoices)
              UNION SELECT invoice_id, account_id FROM apply_changes)
        WHERE id = c.invoice_id AND billed = c.account_id)
), totals AS (
    SELECT pair, coalesce(sum(s), 0)::BIGINT AS rows_source, coalesce(sum(t), 0)::BIGINT AS rows_copy,
           count(*) FILTER (bad) AS bad_keys, new_orphans
    FROM orphans LEFT JOIN all_keys USING (pair) GROUP BY ALL
)
SELECT *, CASE
    WHEN bad_keys + new_orphans > 0 THEN 'REJECTED'
    WHEN EXISTS (
        FROM totals p WHERE p.bad_keys + p.new_orphans > 0
        AND (c.pair = 'charges' OR c.pair = 'invoices' AND p.pair = 'accounts')) THEN 'BLOCKED'
    ELSE 'ACCEPTED' END AS verdict
FROM totals c
