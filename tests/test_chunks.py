"""Test distributed chunking against ``ntile``, and test the chunk-based comparisons."""

import random

import pytest

from copyproof import Table, TablePair
from copyproof.frames import create_local_df
from copyproof.operators import checksums, drill_down, key_ranges
from tests.support import assert_same_rows, make_pair, row_hash, collect_rows

SCHEMA = "id long, note string"
ROWS = [(key, f"note {key}") for key in range(600)]


def skewed_rows() -> list[tuple]:
    """Generate rows where a third share a key, a sixth are exact duplicates and some keys are null."""
    rng = random.Random(3)
    rows = [(rng.randint(-(10**12), 10**12), "spread") for _ in range(1400)]
    rows += [(42, f"variant {n}") for n in range(1000)] + [(7, "copy")] * 500
    rows += [(None, rng.choice(["a", "b", None])) for _ in range(101)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("chunks", [1, 7, 2**31 - 1])
def test_chunk_checksums_match_ntile(spark, tiny_buckets, chunks):
    table = Table(
        "t", "source", create_local_df(spark, skewed_rows(), SCHEMA), ("id",), chunks
    )
    expected_df = (
        table.rows.selectExpr("id", f"{table.row_hash} AS hash")
        .selectExpr(
            "hash", f"ntile({chunks}) OVER (ORDER BY id NULLS LAST, hash) AS chunk"
        )
        .groupBy("chunk")
        .agg({"hash": "sum", "*": "count"})
        .select("chunk", "sum(hash)", "count(1)")
    )
    assert_same_rows(
        checksums.chunk_checksums([table]).drop("pair", "side"),
        collect_rows(expected_df),
    )


def test_comparison_ignores_row_order_padding_and_numeric_types(spark):
    source_df = create_local_df(
        spark, [(n, "x  ", 0.1) for n in range(50)], "ID int, a string, b float"
    )
    target_rows = [(n, "x", 0.1) for n in reversed(range(50))]
    target_df = create_local_df(spark, target_rows, "id long, a string, b double")
    assert checksums.compare_chunks(
        [TablePair("t", source_df, target_df, ("id",), 7)]
    ).isEmpty()


def test_reports_chunks_present_on_only_one_side(spark):
    result_df = checksums.compare_chunks([make_pair(spark, SCHEMA, ROWS[:2], [])])
    expected = [
        ("t", key + 1, row_hash(f"{key}|{note}"), None, 1, None)
        for key, note in ROWS[:2]
    ]
    assert_same_rows(result_df, expected)


def test_missing_row_affects_one_range_chunk_and_one_hash_chunk(spark):
    pair = make_pair(spark, SCHEMA, ROWS, ROWS[:7] + ROWS[8:], chunks=10)
    mismatched_df = key_ranges.range_chunk_compare([pair]).filter("verdict = 'DIFF'")
    assert collect_rows(
        mismatched_df.select("chunk_id", "last_key", "rows_target")
    ) == [(1, "59", 59)]
    assert checksums.hash_chunk_compare([pair]).count() == 1


def test_range_comparison_handles_empty_source(spark):
    result_df = key_ranges.range_chunk_compare(
        [make_pair(spark, SCHEMA, [], [(None, "x")])]
    )
    assert collect_rows(result_df) == [("t", 1, None, 0, row_hash("∅|x"), 0, 1, "DIFF")]


def test_drill_down_distinguishes_data_mismatches_from_shifted_boundaries(
    spark, tiny_buckets
):
    pair = make_pair(spark, SCHEMA, ROWS, ROWS[:250] + ROWS[251:], chunks=3)
    result = drill_down.drill_mismatched_chunks([pair])
    assert_same_rows(
        result.chunks,
        [("t", 2, "200", "399", 1, 0, "data"), ("t", 3, "400", "599", 0, 0, "shifted")],
    )
    assert collect_rows(result.bad_rows) == [("t", "source", 2, "250", "missing", 1)]


def test_missing_key_ranges_span_buckets(spark, tiny_buckets):
    gaps = [(0, 2), (10, 10), (12, 300), (302, 303), (580, 599)]
    target_rows = [
        row for row in ROWS if not any(low <= row[0] <= high for low, high in gaps)
    ]
    result_df = key_ranges.missing_key_ranges(
        [make_pair(spark, SCHEMA, ROWS, target_rows * 2 + [(None, "")])]
    )
    assert_same_rows(
        result_df, [("t", str(low), str(high), high - low + 1) for low, high in gaps]
    )
