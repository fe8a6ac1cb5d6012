"""DuckDB reference SQL for the corpus queries that can be expressed in plain SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to
FROM payloads
"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_EXPR}) AS text_sha256 FROM documents)
WINDOW same_text AS (PARTITION BY text_sha256)
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place,
        passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
