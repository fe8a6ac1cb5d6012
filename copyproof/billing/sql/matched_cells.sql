-- uses: key_statuses
SELECT pair, row_key, s.key_width, generate_subscripts(s.names, 1) AS place,
       unnest(s.names) AS column_name, unnest(s.kinds) AS kind,
       unnest(s.texts) AS source_text, unnest(t.texts) AS target_text,
       unnest(s.stored) AS source_value, unnest(t.stored) AS target_value
FROM key_statuses
JOIN (FROM hashed_rows WHERE side = 'source') s USING (pair, row_key)
JOIN (FROM hashed_rows WHERE side = 'target') t USING (pair, row_key)
WHERE rows_source = 1 AND rows_target = 1
