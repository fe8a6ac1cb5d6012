"""Tests for mismatch hotspot detection: results against a brute-force search, and shuffle cost."""

import itertools
import random
from collections import Counter

import pytest

from copyproof import TablePair
from copyproof.operators import hotspots
from tests.support import (
    assert_same_rows,
    make_pair,
    collect_rows,
    collect_stage_metrics,
)

SCHEMA = "id int, owner int, code string, day int"
DIMENSIONS = {"owner": "owner", "the code": "code", "day.no": "day"}


def find_minimal_hot_segments(
    source: list, target: list, min_mismatches: int, min_lift: int
) -> list:
    key_counts = Counter(row[0] for row in source + target)
    target_rows = set(target)
    row_counts, mismatch_counts = Counter(), Counter()
    for row in source:
        for size in range(len(row)):
            for segment in map(
                frozenset, itertools.combinations(enumerate(row[1:]), size)
            ):
                row_counts[segment] += 1
                mismatch_counts[segment] += (
                    key_counts[row[0]] != 2 or row not in target_rows
                )
    total_rows = row_counts.pop(frozenset())
    total_mismatches = mismatch_counts.pop(frozenset())
    hot_segments = [
        segment
        for segment, count in mismatch_counts.items()
        if count >= min_mismatches
        and count * total_rows >= min_lift * total_mismatches * row_counts[segment]
    ]
    baseline_rate = total_mismatches / total_rows
    return [
        (
            *map(dict(s).get, range(len(DIMENSIONS))),
            row_counts[s],
            mismatch_counts[s],
            mismatch_counts[s] / row_counts[s] / baseline_rate,
        )
        for s in hot_segments
        if not any(other < s for other in hot_segments)
    ]


@pytest.mark.parametrize(
    ("min_damaged", "min_lift", "broadcast_limit"),
    [(5, 3, "10MB"), (2, 3, "-1"), (0, 0, "10MB")],
)
def test_hotspots_match_brute_force_with_nulls_and_duplicates(
    spark, configure, monkeypatch, min_damaged, min_lift, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(hotspots, "SEGMENTS_PER_TASK", 500)
    choice = random.Random(1).choice
    source = [
        (
            n,
            choice([None, *range(60)]),
            choice([None, "", "a", "b"]),
            choice([None, 1, 2, 3, 4]),
        )
        for n in range(900)
    ]
    target = [
        row
        for row in source
        if row[0] % 31 and row[1] is not None and row[2:] != (None, 2)
    ]
    # One owner just meets the threshold of five mismatched rows; another is one row short.
    source += [(1000 + n, 100 + n // 5, "a", 1) for n in range(9)]
    source += [(None, 1, "a", 1), *source[:6]]
    target += [(None, 1, "a", 1), *target[10:16], (5000, 1, "a", 1)]

    pair = make_pair(spark, SCHEMA, source, target)
    expected = find_minimal_hot_segments(source, target, min_damaged, min_lift)
    assert len(expected) >= 3
    assert_same_rows(
        hotspots.damage_hotspots(pair, DIMENSIONS, min_damaged, min_lift), expected
    )


def test_no_hotspots_when_either_side_is_empty(spark):
    rows = [(n, 1, "a", 1) for n in range(9)]
    for sides in ([], rows), (rows, []):
        assert hotspots.damage_hotspots(
            make_pair(spark, SCHEMA, *sides), DIMENSIONS
        ).isEmpty()


def test_segment_grouping_respects_collation(spark):
    source = [(n, 1, code, 1) for n, code in enumerate("aaaAAA" + "b" * 18)]
    pair = make_pair(spark, SCHEMA, source, source[6:])
    result_df = hotspots.damage_hotspots(pair, {"code": "code COLLATE UTF8_LCASE"})
    assert_same_rows(result_df.drop("code"), [(6, 6, 4.0)])


def test_infrequent_values_are_pruned_from_segments(spark):
    num_rows, actual = 20_000, []
    source_df = spark.range(num_rows)
    pair = TablePair("t", source_df, source_df.filter("id % 11 != 0"), ("id",))
    dimensions = {
        "owner": "id DIV 3",
        "a": "id % 2",
        "b": "id % 3",
        "c": "id % 5",
        "d": "id % 11",
    }
    metrics = collect_stage_metrics(
        spark,
        lambda: actual.extend(collect_rows(hotspots.damage_hotspots(pair, dimensions))),
    )
    assert_same_rows(actual, [(None, None, None, None, 0, 1819, 1819, num_rows / 1819)])
    assert metrics["rows_shuffled"] < 4 * num_rows
