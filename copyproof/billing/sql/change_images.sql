-- Every change with the canonical text and the hash of the row that it carries.
SELECT *,
       array_to_string([coalesce(text, '∅') FOR text IN [
           invoice_id::VARCHAR,
           account_id::VARCHAR,
           regexp_replace(rtrim(status, ' '), '([\\|∅])', '\\\1', 'g'),
           regexp_replace(rtrim(currency, ' '), '([\\|∅])', '\\\1', 'g'),
           rtrim(rtrim(amount::VARCHAR, '0'), '.'),
           CASE WHEN isnan(fx_rate) THEN 'NaN'
                WHEN isinf(fx_rate) THEN replace(fx_rate::VARCHAR, 'inf', 'Infinity')
                ELSE rtrim(rtrim(fx_rate::VARCHAR::DECIMAL(38, 9)::VARCHAR, '0'), '.') END,
           left(strftime(issued_at, '%Y-%m-%dT%H:%M:%S.%f'), 23),
           due_on || 'T00:00:00.000',
           regexp_replace(rtrim(memo, ' '), '([\\|∅])', '\\\1', 'g'),
           row_version::VARCHAR,
           left(strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f'), 23)
       ]], '|') AS image,
       (('0x' || md5(image)[:8])::BIGINT + 2147483648) % 4294967296 - 2147483648 AS image_hash
FROM invoice_changes
