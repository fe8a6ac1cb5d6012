-- uses: account_places
SELECT account_id, s.state AS state_source, s.root AS root_source, s.depth AS depth_source,
       t.state AS state_target, t.root AS root_target, t.depth AS depth_target
FROM account_places s JOIN account_places t USING (account_id)
WHERE s.side = 'source' AND t.side = 'target'
  AND (s.state != t.state OR s.root != t.root OR s.depth != t.depth)
