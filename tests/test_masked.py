"""Tests for differences masked by canonicalization: edge cases, type migrations and shuffle cost."""

import itertools
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from copyproof import TablePair
from copyproof.frames import create_local_df
from copyproof.operators import cells, matching
from tests.support import (
    assert_same_rows,
    make_pair,
    get_physical_plan,
    collect_rows,
    collect_stage_metrics,
)

FLOATS = [
    0.0,
    -0.0,
    1e-12,
    0.1,
    0.1000000001,
    0.0012345678,
    1.0,
    2e23,
    1e30,
    math.nan,
    math.inf,
]
TIMESTAMPS = [
    datetime(*datetime_parts, microsecond)
    for datetime_parts in [
        (1969, 12, 31, 23, 59, 59),
        (2024, 3, 10, 0, 0, 0),
        (2024, 3, 10, 2, 30, 0),
    ]
    for microsecond in (0, 1, 999_000, 999_500)
]
VALUES_BY_TYPE = {
    "int": [0, 1],
    "float": FLOATS,
    "double": FLOATS,
    "decimal(5,2)": list(map(Decimal, ["0", "0.1", "1"])),
    "decimal(38,10)": list(
        map(Decimal, ["0", "1e-10", "0.1", "0.9999999999", "1", "2e23"])
    ),
    "date": [date(2024, 3, 10)],
    "timestamp_ntz": TIMESTAMPS,
    "timestamp": [ts.replace(tzinfo=UTC) for ts in TIMESTAMPS],
    "string": ["", " ", "1", "1 ", "1  ", " 1", "1\t", "∅"],
}
TYPE_MIGRATIONS = [
    ("int", "decimal(5,2)"),
    ("int", "double"),
    ("int", "string"),
    ("float", "double"),
    ("double", "double"),
    ("double", "decimal(38,10)"),
    ("decimal(5,2)", "float"),
    ("decimal(38,10)", "decimal(5,2)"),
    ("timestamp_ntz", "date"),
    ("timestamp_ntz", "timestamp"),
    ("string", "string"),
]


@pytest.mark.parametrize(("old", "new"), TYPE_MIGRATIONS)
def test_lossy_value_prefilter_preserves_counts(spark, monkeypatch, old, new):
    value_pairs = list(
        itertools.product([None, *VALUES_BY_TYPE[old]], [None, *VALUES_BY_TYPE[new]])
    )
    value_pairs += [(None, None)] * 8 * len(value_pairs)
    source_df, target_df = (
        create_local_df(
            spark, enumerate(values), f"id {key_type}, `the.value` {value_type}"
        )
        for values, key_type, value_type in zip(
            zip(*value_pairs), ("int", "long"), (old, new)
        )
    )
    pair = TablePair("t", source_df, target_df, ("id",))
    prefiltered_counts = collect_rows(cells.masked_differences([pair]))
    monkeypatch.setattr(cells, "only_lossy", lambda *args: args)
    assert_same_rows(cells.masked_differences([pair]), prefiltered_counts)


@pytest.mark.parametrize("code", ["x", "x "])
def test_counts_only_one_to_one_key_matches(spark, code):
    identical_rows = [(str(n), "a") for n in range(200)]
    source = [
        (None, "a "),
        ("pad ", "a"),
        ("late", "a"),
        ("both", "a "),
        ("other", "a "),
    ]
    target = [(None, "a"), ("pad", "a"), ("late", "a "), ("both", "a "), ("other", "b")]
    source += [
        ("null", " "),
        ("lost", "a "),
        ("twice", "a "),
        ("twice", "a"),
        ("copied", "a "),
    ]
    target += [
        ("null", None),
        ("extra", "a "),
        ("twice", "a"),
        ("copied", "a"),
        ("copied", "a"),
    ]
    pair = make_pair(
        spark,
        "id string, `the.note` string, code string",
        [(*row, code) for row in identical_rows + source],
        [(*row, "x") for row in identical_rows + target],
    )
    expected = [("t", "id", 1), ("t", "the.note", 2)] + [("t", "code", 206)] * (
        code != "x"
    )
    assert_same_rows(cells.masked_differences([pair]), expected)


@pytest.mark.parametrize("key_type", ["long", "double"])
def test_composite_key_matching_is_null_safe(spark, key_type):
    keys = [(None, None), (None, 1), (1, None), *((n, n) for n in range(50))]
    source = [(*key, "a " if None in key else "a") for key in keys]
    pair = TablePair(
        "t",
        create_local_df(spark, source, "id int, line int, note string"),
        create_local_df(
            spark,
            [(*key, "a") for key in keys],
            f"ID {key_type}, LINE int, memo string",
        ),
        ("id", "line"),
    )
    assert_same_rows(cells.masked_differences([pair]), [("t", "note", 3)])


def test_returns_empty_result_without_masked_differences(spark):
    schema = "id int, note string"
    result_df = cells.masked_differences(
        [
            make_pair(spark, schema, [], []),
            make_pair(
                spark, schema, [(1, "a"), (None, None)], [(1, "b"), (None, None)]
            ),
            make_pair(spark, "id int", [(1,)], [(1,)]),
        ]
    )
    source_only_result_df = cells.masked_differences(
        [make_pair(spark, schema, [(1, "a ")], [])]
    )
    assert (
        result_df.isEmpty()
        and source_only_result_df.isEmpty()
        and result_df.dtypes == source_only_result_df.dtypes
    )


@pytest.mark.parametrize("code", ["x", "x "])
def test_losslessly_canonicalized_values_are_not_shuffled(spark, code):
    num_rows, actual = 50_000, []
    ids_df = spark.range(num_rows, numPartitions=4)
    note_expr = "sha2(hex(id), 512)"
    source_df = ids_df.selectExpr("id", f"{note_expr} AS note", f"'{code}' AS code")
    target_df = ids_df.selectExpr(
        "id", f"{note_expr} || if(id % 5000 = 0, ' ', '') AS note", "'x' AS code"
    )
    pair = TablePair("t", source_df, target_df, ("id",))
    metrics = collect_stage_metrics(
        spark, lambda: actual.extend(collect_rows(cells.masked_differences([pair])))
    )
    assert_same_rows(
        actual, [("t", "note", 10)] + [("t", "code", num_rows)] * (code != "x")
    )
    assert metrics["bytes_shuffled"] < (num_rows if code == "x" else 2 * num_rows * 30)


def test_skewed_key_with_padded_values_does_not_shuffle_all_rows(spark):
    num_rows = 20_000
    source_df = spark.range(num_rows, numPartitions=4).selectExpr("id", "'a' AS note")
    pair = TablePair(
        "t", source_df, source_df.union(source_df.selectExpr("7", "'a '")), ("id",)
    )
    metrics = collect_stage_metrics(
        spark, lambda: assert_same_rows(cells.masked_differences([pair]), [])
    )
    assert metrics["rows_shuffled"] < num_rows / 100


def test_skips_bitmap_filter_when_it_would_saturate(spark, monkeypatch):
    monkeypatch.setattr(matching, "_LOSSY_SLICES", 64)
    source = [(n, "a " if n < 20 else "a") for n in range(1000)]
    pair = make_pair(
        spark, "id int, note string", source, [(n, "a") for n in range(1000)]
    )
    result_df = cells.masked_differences([pair])
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(result_df, [("t", "note", 20)])
