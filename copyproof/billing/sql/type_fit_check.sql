-- The target's other new types are wider than the source's, so they alter nothing.
SELECT 'tariffs' AS pair, 'unit_price' AS column_name, 'decimal(12,4)' AS source_type,
       'decimal(18,10)' AS target_type, 0::BIGINT AS rows_altered
UNION ALL SELECT 'tariffs', 'valid_from', 'timestamp_ntz', 'date', count(*)
FROM src_tariffs WHERE date_trunc('millisecond', valid_from) != date_trunc('day', valid_from)
UNION ALL SELECT 'accounts', 'opened_on', 'timestamp_ntz', 'date', count(*)
FROM src_accounts WHERE date_trunc('millisecond', opened_on) != date_trunc('day', opened_on)
UNION ALL VALUES
    ('accounts', 'credit_limit', 'decimal(14,2)', 'decimal(18,4)', 0),
    ('invoices', 'amount', 'decimal(14,2)', 'decimal(18,4)', 0),
    ('charges', 'quantity', 'int', 'bigint', 0),
    ('charges', 'amount', 'decimal(14,2)', 'decimal(18,4)', 0),
    ('charges', 'tax_rate', 'float', 'double', 0)
