WITH RECURSIVE accounts AS (
    SELECT side, account_id, min(parent_id) AS parent_id
    FROM (SELECT 'source' AS side, account_id, parent_id FROM src_accounts
          UNION ALL SELECT 'target', account_id, parent_id FROM tgt_accounts)
    WHERE account_id IS NOT NULL GROUP BY ALL
), descended AS (
    -- Walks down from the top accounts and from those whose parent is absent.
    SELECT side, account_id, if(parent_id IS NULL, 'rooted', 'dangling') AS state,
           if(parent_id IS NULL, account_id, NULL) AS root, if(parent_id IS NULL, 0, NULL) AS depth
    FROM accounts a
    WHERE NOT EXISTS (FROM accounts p WHERE p.side = a.side AND p.account_id = a.parent_id)
    UNION ALL
    SELECT a.side, a.account_id, state, root, depth + 1
    FROM descended d JOIN accounts a ON a.side = d.side AND a.parent_id = d.account_id
)
SELECT side, account_id, coalesce(state, 'cyclic') AS state, root, depth
FROM accounts LEFT JOIN descended USING (side, account_id)
