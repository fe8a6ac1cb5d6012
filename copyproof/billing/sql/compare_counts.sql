-- uses: pair_names, stored_rows
SELECT pair, count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target,
       if(rows_source = rows_target, 'MATCH', 'DIFF') AS verdict
FROM pair_names LEFT JOIN stored_rows USING (pair) GROUP BY pair
