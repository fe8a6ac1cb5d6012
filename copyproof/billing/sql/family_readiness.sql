-- uses: account_bundle_compare
WITH RECURSIVE accounts AS (
    SELECT account_id, min(parent_id) AS parent_id
    FROM (SELECT account_id, parent_id FROM src_accounts
          UNION ALL
          SELECT account_id, parent_id FROM tgt_accounts ANTI JOIN src_accounts USING (account_id))
    WHERE account_id IS NOT NULL GROUP BY ALL
), descended AS (
    SELECT account_id, account_id AS root FROM accounts WHERE parent_id IS NULL
    UNION ALL
    SELECT a.account_id, root FROM descended d JOIN accounts a ON a.parent_id = d.account_id
)
SELECT root, count(*) AS members, count(*) FILTER (NOT ready) AS blocked_members,
       sum(rows_source)::BIGINT AS rows_source, bool_and(ready) AS ready
FROM accounts LEFT JOIN descended USING (account_id) JOIN account_bundle_compare USING (account_id)
GROUP BY root
