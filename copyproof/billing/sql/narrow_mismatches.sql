-- uses: hashed_rows
WITH RECURSIVE differing AS (
    SELECT pair, md5(row_key)[:digits] AS prefix,
           count(*) FILTER (side = 'source') AS rows_source,
           count(*) FILTER (side = 'target') AS rows_target,
           sum(if(side = 'source', row_hash, 0))::BIGINT AS sum_source,
           sum(if(side = 'target', row_hash, 0))::BIGINT AS sum_target
    FROM (SELECT pair, side, row_key, row_hash, unnest(range(1, 9)) AS digits FROM hashed_rows)
    GROUP BY 1, 2 HAVING rows_source != rows_target OR sum_source != sum_target
), visited AS (
    FROM differing WHERE length(prefix) = 1
    UNION ALL
    SELECT d.* FROM visited v JOIN differing d ON d.pair = v.pair AND d.prefix[:-2] = v.prefix
    WHERE greatest(v.rows_source, v.rows_target) > 16
)
SELECT * FROM visited WHERE greatest(rows_source, rows_target) <= 16 OR length(prefix) = 8
