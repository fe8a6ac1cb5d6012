-- Every row of the eight tables, with its column names, types and values as lists.
SELECT 'tariffs' AS pair, 'source' AS side, [UNPACK(alias(COLUMNS(*)))] AS names,
       [UNPACK(typeof(COLUMNS(*)))] AS types, [UNPACK(COLUMNS(*)::VARCHAR)] AS stored FROM src_tariffs
UNION ALL SELECT 'tariffs', 'target', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM tgt_tariffs
UNION ALL SELECT 'accounts', 'source', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_accounts
UNION ALL SELECT 'accounts', 'target', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM tgt_accounts
UNION ALL SELECT 'invoices', 'source', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_invoices
UNION ALL SELECT 'invoices', 'target', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM tgt_invoices
UNION ALL SELECT 'charges', 'source', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_charges
UNION ALL SELECT 'charges', 'target', [UNPACK(alias(COLUMNS(*)))],
       [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM tgt_charges
