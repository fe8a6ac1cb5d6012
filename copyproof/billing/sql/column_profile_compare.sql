-- uses: stored_cells
-- Holds for tables with at least one row.
WITH profiles AS (
    SELECT pair, column_name, side, count(*) - count(value) AS null_rows,
           count(DISTINCT known) AS distinct_values, max(length(known))::INTEGER AS longest,
           arg_min(known, position) AS min_text, arg_max(known, position) AS max_text
    FROM (
        SELECT *, nullif(text, '∅') AS known,
               (if(kind = 'number', try_cast(value AS DOUBLE), 0),
                if(kind = 'number', try_cast(text AS DECIMAL(38, 9)), 0), text) AS position
        FROM stored_cells
    ) GROUP BY ALL
)
SELECT *, if(count(*) OVER (
    PARTITION BY pair, column_name, null_rows, distinct_values, longest, min_text, max_text
) = 2, 'MATCH', 'DIFF') AS verdict
FROM profiles
