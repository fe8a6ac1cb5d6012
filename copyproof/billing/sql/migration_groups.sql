-- uses: table_links
WITH RECURSIVE neighbours AS (
    SELECT name, parent AS other FROM table_links UNION SELECT parent, name FROM table_links
), reached (name, start) AS (
    SELECT name, name FROM table_links
    UNION
    SELECT other, start FROM reached JOIN neighbours USING (name) WHERE start < other
)
SELECT name[1] AS schema_name, name[2] AS table_name, leader[1] AS group_schema,
       leader[2] AS group_table, count(*) OVER (PARTITION BY leader) AS group_size
FROM (SELECT name, min(start) AS leader FROM reached GROUP BY name)
