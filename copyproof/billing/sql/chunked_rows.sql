-- uses: hashed_rows
SELECT pair, side, row_key, key_order, row_hash,
       ntile(100) OVER (PARTITION BY pair, side ORDER BY key_order, row_hash) AS chunk_id
FROM hashed_rows
