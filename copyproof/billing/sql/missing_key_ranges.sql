-- uses: key_statuses
SELECT pair, arg_min(row_key, key_order) AS first_key, arg_max(row_key, key_order) AS last_key,
       count(*) AS missing_rows
FROM (
    SELECT *, sum(sign(rows_target)) OVER (PARTITION BY pair ORDER BY key_order) AS present_so_far
    FROM hashed_rows JOIN key_statuses USING (pair, row_key) WHERE side = 'source'
) WHERE rows_target = 0 GROUP BY pair, present_so_far
