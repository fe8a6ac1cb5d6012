SELECT unnest(['tariffs', 'accounts', 'invoices', 'charges']) AS pair
