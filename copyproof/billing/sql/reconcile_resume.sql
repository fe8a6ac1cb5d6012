-- uses: pair_results
SELECT pair, if(pair < 'invoices', 1, 2) AS finished_in_run, * EXCLUDE (pair) FROM pair_results
