-- uses: matched_cells
SELECT pair, column_name, source_text, target_text, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pair, column_name, source_text) AS share
FROM matched_cells
WHERE pair != 'tariffs'
  AND column_name IN ('zone_code', 'status', 'currency', 'tariff_code', 'tax_rate')
GROUP BY 1, 2, 3, 4 QUALIFY source_text != target_text
