-- uses: pair_names, key_statuses
SELECT pair, n AS sampled_keys, bad_keys, p AS mismatch_rate,
       (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
           AS rate_upper
FROM (
    SELECT pair, count(row_key) AS n, count(status) AS bad_keys, bad_keys / nullif(n, 0) AS p,
           1.96::DOUBLE AS z
    FROM pair_names LEFT JOIN (FROM key_statuses WHERE md5(row_key) LIKE '0%') USING (pair)
    GROUP BY pair
)
