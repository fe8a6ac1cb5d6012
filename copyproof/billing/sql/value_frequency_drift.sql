-- uses: stored_cells
SELECT pair, column_name, text AS value_text,
       count(*) FILTER (side = 'source') AS rows_source,
       count(*) FILTER (side = 'target') AS rows_target,
       CASE WHEN rows_source = 0 THEN 'appeared' WHEN rows_target = 0 THEN 'vanished'
            WHEN rows_target > rows_source THEN 'grew' ELSE 'shrank' END AS drift
FROM stored_cells
WHERE pair != 'tariffs' AND column_name IN ('zone_code', 'status', 'currency', 'tariff_code', 'tax_rate')
GROUP BY 1, 2, 3 HAVING rows_source != rows_target
