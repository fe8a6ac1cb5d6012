-- uses: foreign_key_values
SELECT fk_name, parent_key, count(*) AS orphan_rows, in_source
FROM foreign_key_values WHERE parent_key IS NOT NULL AND NOT in_target GROUP BY ALL
