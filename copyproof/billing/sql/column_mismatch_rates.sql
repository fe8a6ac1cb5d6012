-- uses: matched_cells
-- Holds for pairs with at least one matched row.
SELECT pair, column_name, count(*) AS compared,
       count(*) FILTER (source_text != target_text) AS mismatches,
       mismatches / compared AS mismatch_rate
FROM matched_cells WHERE place > key_width GROUP BY pair, column_name
