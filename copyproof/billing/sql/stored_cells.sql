-- uses: hashed_rows
SELECT pair, side, unnest(names) AS column_name, unnest(types) AS type, unnest(kinds) AS kind,
       unnest(stored) AS value, unnest(texts) AS text
FROM hashed_rows
