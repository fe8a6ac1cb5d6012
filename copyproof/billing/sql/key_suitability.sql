-- uses: stored_rows
-- Holds for tables with at least one row.
WITH keys AS (
    SELECT pair, side, stored[1]::BIGINT AS id, count(*) AS size,
           min(stored[if(pair = 'charges', 8, 7)]::TIMESTAMP) AS moment
    FROM stored_rows WHERE pair != 'tariffs' GROUP BY ALL
)
SELECT pair, side, sum(size)::BIGINT AS row_count, sum(if(id IS NULL, size, 0))::BIGINT AS null_keys,
       count(id) AS distinct_keys, count(id) FILTER (moment < previous) AS descents,
       distinct_keys = row_count AS is_unique, descents = 0 AS is_monotonic
FROM (
    SELECT *, lag(moment IGNORE NULLS) OVER (PARTITION BY pair, side ORDER BY id) AS previous FROM keys
) GROUP BY pair, side
