-- uses: matched_cells
WITH changed AS (
    SELECT pair, column_name, kind, source_text AS s, target_text AS t,
           try_cast(s AS DECIMAL(38, 9)) AS x, try_cast(t AS DECIMAL(38, 9)) AS y,
           epoch_ms(try_cast(s AS TIMESTAMP)) - epoch_ms(try_cast(t AS TIMESTAMP)) AS ms
    FROM matched_cells WHERE source_text != target_text
)
SELECT pair, column_name, CASE
    WHEN t = '∅' THEN 'became_null'
    WHEN s = '∅' THEN 'was_null'
    WHEN kind = 'string' AND lower(s) = lower(t) THEN 'case'
    WHEN kind = 'string'
     AND regexp_replace(s, '[ \t\r\n]', '', 'g') = regexp_replace(t, '[ \t\r\n]', '', 'g')
        THEN 'white_space'
    WHEN kind = 'string' AND starts_with(s, t) THEN 'truncated'
    WHEN kind = 'string' AND regexp_matches(s, '[^[:ascii:]]') THEN 'encoding'
    WHEN kind = 'number' AND x = -y THEN 'sign'
    WHEN kind = 'number' AND abs(x - y) < 1 THEN 'rounding'
    WHEN kind = 'time' AND ms % 3600000 = 0 THEN 'time_shift'
    WHEN kind = 'time' AND abs(ms) < 1000 THEN 'time_precision'
    ELSE 'other' END AS cause,
    count(*) AS cells
FROM changed GROUP BY ALL
