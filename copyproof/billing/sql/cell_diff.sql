-- uses: matched_cells
SELECT pair, row_key, column_name, source_text, target_text
FROM matched_cells WHERE source_text != target_text
