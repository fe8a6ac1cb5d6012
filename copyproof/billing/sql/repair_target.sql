-- uses: pair_names, key_statuses
WITH repaired AS (
    -- The copy ends up with the source's rows, but its two date columns drop the time of day.
    SELECT pair, row_key, canonical_row, array_to_string(list_transform(texts, lambda text, i: if(
        names[i] IN ('valid_from', 'opened_on') AND text != '∅', text[:10] || 'T00:00:00.000', text
    )), '|') AS copied
    FROM hashed_rows WHERE side = 'source'
), keys AS (
    SELECT pair, row_key, count(*) AS size, size > 1 OR bool_or(copied != canonical_row) AS differs,
           sum((('0x' || md5(copied)[:8])::BIGINT + 2147483648) % 4294967296 - 2147483648) AS total
    FROM repaired GROUP BY pair, row_key
)
SELECT pair, count(*) FILTER (status = 'missing') AS keys_inserted,
       count(*) FILTER (status = 'extra') AS keys_deleted,
       count(*) FILTER (status IN ('changed', 'duplicated')) AS keys_replaced,
       coalesce(sum(size), 0)::BIGINT AS rows_after, coalesce(sum(total), 0)::BIGINT AS checksum_after,
       count(*) FILTER (differs) AS keys_still_different
FROM pair_names LEFT JOIN key_statuses USING (pair) LEFT JOIN keys USING (pair, row_key)
GROUP BY pair
