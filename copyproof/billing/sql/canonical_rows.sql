-- uses: hashed_rows
SELECT pair, side, row_key, canonical_row FROM hashed_rows
