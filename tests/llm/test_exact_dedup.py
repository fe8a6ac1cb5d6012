import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from copyproof.llm import queries
from copyproof.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from copyproof.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, make_corpus
from tests.support import assert_matches_sql, assert_same_rows

ROWS = [
    *((i, "Hot Text" if i % 2 else "hot text") for i in range(100)),
    *((i, f"text {i // 3}") for i in range(100, 250)),
    (99, "Hot Text"),
    (None, "HOT TEXT"),
    (300, "É"),
    (301, "é"),
    (302, "é "),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).digest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_result_is_independent_of_sketch_size(spark, counters):
    result = find_exact_duplicates(make_corpus(spark, ROWS), counters)
    assert_same_rows(result, list(brute_force_dedup(ROWS)))


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_corpus(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs, counters=4)
    assert deduplicated.columns == docs.columns
    expected = [(row[0], "digest") for row in brute_force_dedup(ROWS) if row[3]]
    assert_same_rows(deduplicated.select("doc_id", "digest"), expected)


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    stream = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=97)
    summary = pa.Table.from_batches(misra_gries(iter(batches), counters=20)).to_pydict()
    weights = dict(zip(summary["digest"], summary["weight"]))
    assert 0 < len(weights) <= 20
    assert all(
        0 <= n - weights.get(item, 0) <= 5000 / 21
        for item, n in Counter(stream).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).count() == 0
    assert drop_exact_duplicates(make_corpus(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.report_exact_duplicates(spark, data_dir).toArrow()
    assert_matches_sql(result, EXACT_DUPLICATES_SQL, data_dir)
