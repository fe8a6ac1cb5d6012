import hashlib
import random
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from copyproof.llm import queries
from copyproof.llm.arrays import RaggedArray
from copyproof.llm.recompression import WordMatcher, remove_repeated_passages
from copyproof.llm.statements import REPEATED_PASSAGES_SQL
from copyproof.llm.suffix_dedup import ByteMatcher, remove_repeated_bytes
from copyproof.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, split_words
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

PASSAGE = generate_text(1, 70)
LONG_TEXT = generate_text(2, 80_000)
ROWS = [
    *(
        (100 + i, f"{generate_text(100 + i, i)} {PASSAGE} {generate_text(200 + i, 5)}")
        for i in range(40)
    ),
    *((200 + i, generate_text(i, 150, vocabulary=1)) for i in range(10)),
    (1, " ".join(PASSAGE.split()[:49])),
    (2, "\t\n".join(PASSAGE.split()[10:60])),
    (3, "a " * 300),
    (4, "a " * 50 + "b " + "a " * 49),
    (5, "a b " * 100),
    (6, "b a " * 30 + "é" * 60),
    (7, "é" * 25 + " " + "é" * 24),
    (8, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
    (8, generate_text(3, 60)),
    (9, LONG_TEXT),
    (10, f"{LONG_TEXT[:100_000]} changed {LONG_TEXT[100_000:]}"),
    (None, f"{PASSAGE} {generate_text(4, 60)}"),
    (None, generate_text(4, 60)),
    *EDGE_CASE_ROWS,
]
LAYOUTS = [{}, {"block_bytes": 20_000, "hot_anchor": 5}]


def brute_force_repeats(rows, tokenize, window=50):
    """Yield each document's ID, its retained units and a per-unit removal mask."""
    documents = [(doc_id, tokenize(text or "")) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, units in documents:
        for i in range(len(units) - window + 1):
            key = units[i : i + window]
            min_doc_ids[key] = min(
                min_doc_ids.get(key, inf), inf if doc_id is None else doc_id
            )
    for doc_id, units in documents:
        mask = [False] * len(units)
        for i in range(len(units) - window + 1):
            if min_doc_ids[units[i : i + window]] < (inf if doc_id is None else doc_id):
                mask[i : i + window] = [True] * window
        yield doc_id, [
            unit for unit, is_removed in zip(units, mask) if not is_removed
        ], mask


def removed_ranges(mask):
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def as_pairs(ranges):
    return [(span["start"], span["end"]) for span in ranges]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_repeated_passages_match_brute_force(spark, layout):
    actual = collect_rows(remove_repeated_passages(make_corpus(spark, ROWS), **layout))
    expected = brute_force_repeats(ROWS, lambda text: tuple(split_words(text)))
    assert_same_rows(
        [(*row[:3], as_pairs(row[3]), split_words(row[4])) for row in actual],
        [
            (doc_id, len(mask), sum(mask), removed_ranges(mask), retained)
            for doc_id, retained, mask in expected
        ],
    )
    assert (2, "\t\n".join(PASSAGE.split()[10:60])) in [
        (row[0], row[4]) for row in actual
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_repeated_bytes_match_brute_force(spark, layout):
    actual = collect_rows(remove_repeated_bytes(make_corpus(spark, ROWS), **layout))
    expected = brute_force_repeats(ROWS, str.encode)
    assert_same_rows(
        [(*row[:3], as_pairs(row[3]), row[4]) for row in actual],
        [
            (i, len(mask), sum(mask), removed_ranges(mask), bytes(retained))
            for i, retained, mask in expected
        ],
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_removes_nothing_from_empty_or_blank_corpus(spark, remove):
    assert remove(make_corpus(spark, [])).count() == 0
    blank_df = remove(make_corpus(spark, [(1, None), (2, "")])).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(blank_df, [(1, 0), (2, 0)])


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(17, 50), st.booleans())
def test_anchor_depends_only_on_window_contents(seed, vocab_size, window, by_words):
    rng = random.Random(seed)
    matcher_cls, separator = (WordMatcher, " ") if by_words else (ByteMatcher, "")
    units = rng.choices("abcdef"[:vocab_size], k=window + 40)

    def compute_anchors(segment):
        texts = RaggedArray.of_bytes(pa.array([separator.join(segment)]))
        return matcher_cls(texts, window).anchors(0, len(segment) - window + 1).tolist()

    start = rng.randrange(41)
    assert compute_anchors(units[start : start + window]) == [
        compute_anchors(units)[start]
    ]


def test_recompression_produces_sparse_anchors():
    anchors = WordMatcher(RaggedArray.of_bytes(pa.array([LONG_TEXT])), 50).anchors(
        0, 60_000
    )
    assert len(set(anchors.tolist())) < 60_000 / 8


@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(17, 70), st.sampled_from([0.01, 0.05, 0.5]))
def test_deep_shallow_sort_matches_builtin_sort(seed, depth, noise):
    rng = random.Random(seed)
    data = bytes(
        rng.choices(b"a\x00\x7f\xff", [3 - 3 * noise, noise, noise, noise], k=600)
    )
    suffixes = np.arange(len(data) - depth + 1)
    order, differs = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, suffixes // 250, depth
    )
    actual = [(start // 250, data[start : start + depth]) for start in order.tolist()]
    assert sorted(order) == suffixes.tolist() and actual == sorted(actual)
    assert differs.tolist() == [
        current != previous for current, previous in zip(actual, [None, *actual])
    ]


def test_repeated_passages_query_matches_sql(spark, data_dir):
    result = queries.report_repeated_passages(spark, data_dir).toArrow()
    assert_matches_sql(result, REPEATED_PASSAGES_SQL, data_dir)


def test_repeated_bytes_query_matches_brute_force(spark, data_dir):
    rows = collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        queries.report_repeated_bytes(spark, data_dir),
        [
            (
                doc_id,
                len(mask),
                sum(mask),
                len(removed_ranges(mask)),
                hashlib.sha256(bytes(retained)).hexdigest(),
            )
            for doc_id, retained, mask in brute_force_repeats(rows, str.encode)
        ],
    )
