WITH lines AS (
    SELECT manifest, line_no, [trim(f, e' \t\r\n') FOR f IN string_split(line_text, ',')] AS fields
    FROM manifest_lines WHERE NOT regexp_matches(line_text, '^[ \t\r\n]*(#|$)')
), marked AS (
    SELECT *, CASE
        WHEN len(fields) < 5 THEN 'too_few_fields'
        WHEN coalesce(fields[6], '') = '' THEN 'ok'
        WHEN regexp_full_match(fields[6], '[0-9]+') AND try_cast(fields[6] AS INTEGER) > 0 THEN 'ok'
        ELSE 'bad_chunks' END AS status,
        if(status = 'ok', fields, NULL) AS kept
    FROM lines WHERE fields[6] IS DISTINCT FROM 'chunks'
)
SELECT manifest, line_no, status, kept[1] AS source_schema, kept[2] AS source_table,
       kept[3] AS target_schema, kept[4] AS target_table, kept[5] AS key_column,
       if(status = 'ok', coalesce(try_cast(kept[6] AS INTEGER), 100), NULL) AS chunks
FROM marked
