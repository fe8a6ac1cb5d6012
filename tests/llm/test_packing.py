from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from copyproof.llm import queries
from copyproof.llm.bin_slack import solve_subset_sum, plan_slots
from copyproof.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ids_crc32,
    generate_text,
    token_ids,
)
from tests.support import collect_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)


def sequence_sizes(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == end_offsets[piece["sequence_id"]] and piece["length"] > 0
        )
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return [end_offsets[sequence_id] for sequence_id in sorted(end_offsets)]


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_is_optimal(counts, capacity):
    subset = solve_subset_sum(counts, capacity)
    choices = product(*(range(count + 1) for count in counts.values()))
    sums = (
        sum(length * count for length, count in zip(counts, choice))
        for choice in choices
    )
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 + length**3 for length in range(1, 257)}
    slots = plan_slots(histogram, 256, 2)
    assert len(slots) < 3000
    assert sum(slot.count for slot in slots) == sum(histogram.values())


@pytest.mark.parametrize("max_slack, broadcast", [(0, "10m"), (3, "-1"), (64, "10m")])
def test_each_token_is_packed_exactly_once(spark, configure, max_slack, broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rows = [
        (i, generate_text(i, i % 70) if i % 3 else generate_text(0, 20))
        for i in range(300)
    ] + EDGE_CASE_ROWS
    packed = pack_documents(make_corpus(spark, rows), capacity=64, max_slack=max_slack)
    pieces = packed.toArrow().to_pylist()
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece["token_ids"], "<u4").tolist())
    )
    encoded = [(doc_id, token_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded
        for i, token in enumerate(ids)
    )
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 64 and min(sizes[:-1]) >= 64 - max_slack
    if max_slack == 64:
        assert len(pieces) == sum(-(-len(ids) // 64) for _, ids in encoded)


@pytest.mark.parametrize("text, padded_length", [("a b c", 4), ("a b c d", 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padded_length):
    pieces = pack_documents(make_corpus(spark, [(1, text)]), capacity=16)
    (sequence,) = assemble_sequences(pieces, capacity=16, pad_id=9).collect()
    padded = (token_ids(text) + [9] * 16)[:padded_length]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == padded


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_corpus(spark, [])).count() == 0


def test_query_packs_corpus_with_high_fill_rate(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    ids_by_doc = {doc_id: token_ids(text) for doc_id, text in collect_rows(table)}
    pieces = queries.report_packed_pieces(spark, data_dir).toArrow().to_pylist()
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == ids_crc32(expected_ids)
    sizes = sequence_sizes(pieces)
    assert sum(sizes) == sum(map(len, ids_by_doc.values())) >= 0.99 * 1024 * len(sizes)
