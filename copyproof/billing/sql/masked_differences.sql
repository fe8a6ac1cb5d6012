-- uses: matched_cells
SELECT pair, column_name, count(*) AS masked_cells FROM matched_cells
WHERE source_text = target_text AND CASE kind
    WHEN 'string' THEN source_value != target_value
    WHEN 'time' THEN source_value::TIMESTAMP != target_value::TIMESTAMP
    WHEN 'number' THEN source_value::DOUBLE != target_value::DOUBLE
        OR try_cast(source_value AS DECIMAL(38, 18)) != try_cast(target_value AS DECIMAL(38, 18)) END
GROUP BY ALL
