-- uses: hashed_rows
-- Holds for tables with at least one row. A column paired with itself stands for that column alone.
WITH keys AS (
    SELECT pair, names[i] AS one, names[j] AS other
    FROM (
        SELECT *, unnest(range(i, len(names) + 1)) AS j
        FROM (SELECT pair, names, texts, generate_subscripts(names, 1) AS i
              FROM hashed_rows WHERE side = 'source')
    ) GROUP BY ALL
    HAVING count(DISTINCT (texts[i], texts[j])) FILTER ('∅' NOT IN (texts[i], texts[j])) = count(*)
)
SELECT pair, if(one = other, one, one || ',' || other) AS key_columns, if(one = other, 1, 2) AS width
FROM keys k
WHERE one = other
   OR NOT EXISTS (FROM keys a WHERE a.pair = k.pair AND a.one = a.other AND a.one IN (k.one, k.other))
