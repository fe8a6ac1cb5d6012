-- uses: hashed_rows
SELECT pair, side, row_key, row_hash FROM hashed_rows
