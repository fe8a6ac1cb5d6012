-- uses: stored_rows
-- Every row with its canonical texts, its key, its hash and a value that sorts in key order.
SELECT *,
       [CASE WHEN t IN ('DATE', 'TIMESTAMP') THEN 'time'
             WHEN t = 'VARCHAR' THEN 'string'
             WHEN t IN ('BOOLEAN', 'BLOB', 'INTEGER[]') THEN 'other'
             ELSE 'number' END FOR t IN types] AS kinds,
       list_transform(stored, lambda v, i: CASE
           WHEN v IS NULL THEN '∅'
           WHEN kinds[i] = 'string' THEN regexp_replace(rtrim(v, ' '), '([\\|∅])', '\\\1', 'g')
           WHEN kinds[i] = 'time' THEN left(strftime(v::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), 23)
           WHEN types[i] = 'BLOB' THEN hex(v::BLOB)
           WHEN kinds[i] = 'other' THEN lower(replace(v, ' ', ''))
           WHEN isnan(v::DOUBLE) THEN 'NaN'
           WHEN isinf(v::DOUBLE) THEN replace(v, 'inf', 'Infinity')
           WHEN abs(v::DOUBLE) >= 1e29 THEN replace(v, 'e+', if(contains(v, '.'), 'E', '.0E'))
           WHEN abs(v::DOUBLE) < 5e-10 THEN '0'
           ELSE rtrim(rtrim(v::DECIMAL(38, 9)::VARCHAR, '0'), '.') END) AS texts,
       if(pair = 'charges', 2, 1) AS key_width,
       array_to_string(texts[:key_width], '|') AS row_key,
       array_to_string(texts, '|') AS canonical_row,
       (('0x' || md5(canonical_row)[:8])::BIGINT + 2147483648) % 4294967296 - 2147483648 AS row_hash,
       ('0x' || md5(row_key)[:3])::BIGINT + 1 AS hash_chunk,
       list_transform(stored, lambda v, i: {
           'number': if(kinds[i] = 'number', try_cast(v AS DECIMAL(38, 9)), NULL), 'text': v
       }) AS orders,
       orders[:key_width] AS key_order
FROM stored_rows
