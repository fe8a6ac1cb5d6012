"""Test how much data jobs read and shuffle, using Spark's stage metrics."""

import os
from dataclasses import replace

import pytest

from copyproof import ChangeFeed, ForeignKey, Table, TablePair
from copyproof.billing import estimates, tables
from copyproof.operators import cells, drill_down, key_bitmap, key_ranges, rows
from copyproof.plans.catch_up import ChecksumLedger
from copyproof.sources import versioned
from copyproof.streaming.confirmation import ConfirmationTracker
from copyproof.streaming.orphan_watch import OrphanMonitor
from tests.support import (
    assert_same_rows,
    make_pair,
    collect_rows,
    collect_stage_metrics,
)

SIZE = 100_000
FEED = ChangeFeed("id", ("id", "row_version"))


@pytest.fixture
def nearly_right(spark) -> TablePair:
    """Return a table pair whose target has 20 changed rows and 20 missing rows."""
    source_df = spark.range(SIZE, numPartitions=4).selectExpr(
        "id", "sha2(hex(id), 512) AS note"
    )
    target_df = source_df.filter("id % 5000 != 1").selectExpr(
        "id", "if(id % 5000 = 0, '', note) AS note"
    )
    return TablePair("t", source_df, target_df, ("id",))


def make_changes(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id AS change_id",
        "'U' AS op",
        "now() AS committed_at",
        "id",
        "2 AS row_version",
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_cell_diff_avoids_shuffling_unchanged_rows_in_full(
    spark, nearly_right, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    diffs = []
    metrics = collect_stage_metrics(
        spark, lambda: diffs.extend(cells.cell_diff([nearly_right]).collect())
    )
    assert len(diffs) == 20 and metrics["bytes_shuffled"] < 2 * SIZE * 40


def test_optimized_comparisons_shuffle_less_than_exact_comparisons(
    spark, nearly_right, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_shuffle_bytes(job) -> int:
        return collect_stage_metrics(spark, lambda: job([nearly_right]).collect())[
            "bytes_shuffled"
        ]

    baseline_bytes = get_shuffle_bytes(rows.row_diff)
    assert get_shuffle_bytes(rows.prefiltered_row_diff) < baseline_bytes / 5
    assert get_shuffle_bytes(drill_down.narrow_mismatches) < baseline_bytes

    source, target = nearly_right.tables
    missing_keys_df = key_bitmap.keys_not_in_bitmap(
        source, key_bitmap.build_key_bitmap(target)
    )
    anti_join_df = source.rows.select("id").join(target.rows, "id", "left_anti")
    assert (
        get_shuffle_bytes(lambda _: missing_keys_df)
        < get_shuffle_bytes(lambda _: anti_join_df) / 5
    )
    assert_same_rows(missing_keys_df, collect_rows(anti_join_df))


def test_screening_billing_charges_shuffles_less_than_anti_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    charges = tables.pair(spark, data_dir, "charges")
    anti_join_df = charges.source.select(*charges.keys).join(
        charges.target, [*charges.keys], "left_anti"
    )
    metrics = collect_stage_metrics(
        spark, lambda: estimates.screen_missing_keys(spark, data_dir).count()
    )
    assert (
        metrics["bytes_shuffled"]
        < collect_stage_metrics(spark, anti_join_df.collect)["bytes_shuffled"]
    )


def test_range_comparison_handles_tables_beyond_per_plan_limit(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "RANGES_PER_PLAN", 5)
    pair = make_pair(spark, "id int", [(1,), (2,)], [(2,)], chunks=2)
    result_df = key_ranges.range_chunk_compare(
        [replace(pair, name=name) for name in "abc"]
    )
    expected = [
        (name, *chunk) for name in "abc" for chunk in [(1, "DIFF"), (2, "MATCH")]
    ]
    assert_same_rows(result_df.select("pair", "chunk_id", "verdict"), expected)


def test_small_batch_reads_only_relevant_state(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target_df = spark.range(SIZE).selectExpr("id", "1 AS row_version")
    change_df = make_changes(spark, 70_000, 70_001)

    ledger = ChecksumLedger(
        spark, f"{tmp_path}/sums", Table("t", "target", target_df, ("id",)), FEED
    )
    assert (
        collect_stage_metrics(spark, lambda: ledger.take_in(change_df))["rows_read"]
        < SIZE / 4
    )

    tracker = ConfirmationTracker(spark, f"{tmp_path}/confirmations", FEED)
    tracker.absorb(tracker.prepare(change_df.limit(0), target_df), 0)
    batch = tracker.prepare(change_df, target_df.limit(0))
    assert (
        collect_stage_metrics(spark, lambda: tracker.absorb(batch, 1))["rows_read"]
        < SIZE / 4
    )
    assert collect_rows(tracker.open_items()) == [(70_000, 70_000, "behind")]


def test_orphan_monitor_reads_bounded_number_of_directories(
    spark, tmp_path, monkeypatch
):
    dir_counts = []
    original_load = versioned.VersionedTable._load
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    monkeypatch.setattr(
        versioned.VersionedTable,
        "_load",
        lambda *args: dir_counts.append(len(args[1])) or original_load(*args),
    )
    fk = ForeignKey("fk", "child", ("id",), "parent", ("id",))
    monitor = OrphanMonitor(spark, str(tmp_path), FEED, fk, spark.range(1))
    for batch_id in (0, 1, 2, 2, 3, 4):
        monitor.absorb(make_changes(spark, 0, batch_id + 2), batch_id)
    assert max(dir_counts) == 2
    assert_same_rows(monitor.alerts().select("id"), [(n,) for n in range(1, 6)])
