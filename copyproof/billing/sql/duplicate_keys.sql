-- uses: hashed_rows
SELECT pair, row_key, count(*) AS row_count, count(DISTINCT canonical_row) AS variants,
       CASE WHEN bool_or(list_count(stored[:key_width]) < key_width) THEN 'null_key'
            WHEN variants = 1 THEN 'repeated' ELSE 'conflicting' END AS kind
FROM hashed_rows WHERE side = 'target'
GROUP BY pair, row_key HAVING row_count > 1 OR kind = 'null_key'
