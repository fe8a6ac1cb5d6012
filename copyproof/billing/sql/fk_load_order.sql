-- uses: table_links
-- Holds for chains of fewer than 200 tables; a longer walk is taken to be a cycle.
WITH RECURSIVE walks (name, steps) AS (
    SELECT name, 0 FROM table_links
    UNION
    SELECT l.name, steps + 1 FROM walks w JOIN table_links l ON l.parent = w.name WHERE steps < 200
)
SELECT name[1] AS schema_name, name[2] AS table_name, parents, nullif(longest, 200) AS wave
FROM (SELECT name, count(parent) AS parents FROM table_links GROUP BY name)
JOIN (SELECT name, max(steps) AS longest FROM walks GROUP BY name) USING (name)
