-- uses: row_diff
SELECT * FROM row_diff
