-- uses: hashed_rows
WITH bags AS (
    SELECT stored[list_position(names, 'account_id')]::BIGINT AS account_id, pair, canonical_row,
           count(*) FILTER (side = 'source') AS s, count(*) FILTER (side = 'target') AS t
    FROM hashed_rows GROUP BY ALL
)
SELECT account_id, sum(s)::BIGINT AS rows_source, sum(t)::BIGINT AS rows_target,
       bool_and(pair != 'accounts' OR s = t) AS account_equal,
       bool_and(pair != 'invoices' OR s = t) AS invoices_equal,
       bool_and(pair != 'charges' OR s = t) AS charges_equal,
       bool_and(s = t) AS ready
FROM bags WHERE account_id IS NOT NULL GROUP BY account_id
