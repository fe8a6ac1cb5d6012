SELECT account_id, count(DISTINCT change_id) AS changes, min(committed_at) AS first_committed_at,
       max(committed_at) AS last_committed_at
FROM invoice_changes ANTI JOIN tgt_accounts USING (account_id)
WHERE op IN ('I', 'U') GROUP BY account_id
