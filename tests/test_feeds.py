"""Tests for change feed jobs, covering restarts, replayed batches and late-arriving events."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from copyproof import ChangeFeed, ForeignKey, Table
from copyproof.frames import create_local_df
from copyproof.operators.checksums import hash_chunk_checksums
from copyproof.plans.catch_up import ChecksumLedger
from copyproof.plans.findings import FindingsLog
from copyproof.streaming.confirmation import ConfirmationTracker
from copyproof.streaming.load_progress import LoadProgressMonitor
from copyproof.streaming.orphan_watch import OrphanMonitor
from copyproof.streaming.replica import Replica
from copyproof.streaming.replication_lag import ReplicationLagMonitor
from copyproof.streaming.version_gaps import VersionGapTracker
from tests.support import assert_same_rows, collect_rows

CHANGE_FEED = ChangeFeed("id", ("id", "owner", "row_version"))
ROW_SCHEMA = "id long, owner long, row_version int"
CHANGE_SCHEMA = f"change_id long, op string, committed_at timestamp_ntz, arrived_at timestamp_ntz, {ROW_SCHEMA}"
# This local time doesn't exist in the session time zone (DST gap).
COMMITTED_AT = datetime(2024, 3, 10, 2, 30)


def make_change_event(change_id, op, key, version, owner=1, lag=timedelta(0)) -> tuple:
    return change_id, op, COMMITTED_AT, COMMITTED_AT + lag, key, owner, version


class LandingZone:
    """A Parquet directory that tests append rows to and read as a streaming source."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def deliver(self, *rows: tuple) -> None:
        df = create_local_df(self._spark, rows, self._schema).coalesce(1)
        df.write.parquet(self._folder, mode="append")


@pytest.fixture
def changes(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "changes", CHANGE_SCHEMA)


@pytest.fixture
def loaded(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "loaded", ROW_SCHEMA)


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


def run_batch_and_fail_before_commit(job, *streams) -> None:
    """Process one micro-batch and fail before Spark commits it, so that a restart replays it."""
    process_batch = job.absorb

    def process_batch_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.absorb = process_batch_and_fail
    with pytest.raises(Exception, match="power cut"):
        job.catch_up(*streams)


def test_late_events_do_not_revert_updates_or_deletes(spark, changes, state):
    changes.deliver(
        make_change_event(5, "D", 1, 2),
        make_change_event(6, "U", 2, 2, owner=8),
        make_change_event(7, "X", 3, 1),
    )
    run_batch_and_fail_before_commit(Replica(spark, state, CHANGE_FEED), changes.stream)
    changes.deliver(
        make_change_event(1, "I", 1, 1),
        make_change_event(2, "I", 2, 1),
        make_change_event(9, "I", None, 1),
    )
    replica = Replica(spark, state, CHANGE_FEED)
    replica.catch_up(changes.stream)
    assert collect_rows(replica.rows()) == [(2, 8, 2)]
    reasons_df = replica.quarantined().select("reason")
    assert_same_rows(reasons_df, [("unknown_operation",), ("null_key",)])


def test_job_runs_with_processing_time_trigger(spark, changes, state):
    replica = Replica(spark, state, CHANGE_FEED)
    query = replica.start(changes.stream, every="100 milliseconds")
    try:
        for change_id in (1, 2):
            changes.deliver(make_change_event(change_id, "U", 1, change_id))
            query.processAllAvailable()
            assert collect_rows(replica.rows()) == [(1, 1, change_id)]
    finally:
        query.stop()


def test_load_progress_does_not_double_count_after_restart(spark, loaded, state):
    rows = [(key, 1, 1) for key in range(4)]
    source = Table("t", "source", create_local_df(spark, rows, ROW_SCHEMA), ("id",))
    loaded.deliver(rows[0], rows[1])
    run_batch_and_fail_before_commit(
        LoadProgressMonitor(spark, state, source), loaded.stream
    )
    loaded.deliver(rows[1], (2, 9, 1))
    monitor = LoadProgressMonitor(spark, state, source)
    monitor.catch_up(loaded.stream)
    expected_states = [("complete",), ("over",), ("damaged",), ("short",)]
    assert_same_rows(monitor.chunks().select("state"), expected_states)


def test_confirmation_items_close_and_reopen_regardless_of_arrival_order(
    spark, changes, loaded, state
):
    changes.deliver(
        make_change_event(1, "I", 1, 1),
        make_change_event(2, "U", 2, 3),
        make_change_event(3, "D", 3, 2),
    )
    loaded.deliver((2, 1, 2), (4, 1, 1), (None, 1, 1))
    tracker = ConfirmationTracker(spark, state, CHANGE_FEED)
    run_batch_and_fail_before_commit(tracker, changes.stream, loaded.stream)
    assert_same_rows(tracker.open_items(), [(1, 1, "absent"), (2, 2, "behind")])

    changes.deliver(make_change_event(4, "I", 4, 1), make_change_event(0, "U", 2, 2))
    loaded.deliver((1, 1, 1), (2, 1, None), (3, 1, 1))
    tracker = ConfirmationTracker(spark, state, CHANGE_FEED)
    tracker.catch_up(changes.stream, loaded.stream)
    assert_same_rows(tracker.open_items(), [(2, 2, "different"), (3, 3, "not_deleted")])


def test_orphan_alerts_are_deduplicated(spark, changes, state):
    fk = ForeignKey("fk", "t", ("owner",), "owners", ("id",))
    orphan_event = make_change_event(1, "I", 1, 1, owner=9)
    changes.deliver(
        orphan_event,
        orphan_event,
        make_change_event(2, "U", 2, 1),
        make_change_event(3, "D", 3, 1, owner=None),
    )
    run_batch_and_fail_before_commit(
        OrphanMonitor(spark, state, CHANGE_FEED, fk, spark.range(2)), changes.stream
    )
    changes.deliver(orphan_event, make_change_event(4, "U", 4, 1, owner=None))
    monitor = OrphanMonitor(spark, state, CHANGE_FEED, fk, spark.range(2))
    monitor.catch_up(changes.stream)
    assert_same_rows(monitor.alerts().select("change_id", "owner"), [(1, 9), (4, None)])


def test_replication_lag_deduplicates_redelivered_events(spark, changes, state):
    late_event = make_change_event(
        1, None, None, None, lag=timedelta(minutes=10, microseconds=1)
    )
    changes.deliver(
        late_event,
        late_event,
        make_change_event(2, "U", 1, 1, lag=timedelta(minutes=10)),
    )
    run_batch_and_fail_before_commit(
        ReplicationLagMonitor(spark, state, CHANGE_FEED), changes.stream
    )
    changes.deliver(
        late_event, make_change_event(3, "U", 1, 2, lag=timedelta(microseconds=-1))
    )
    monitor = ReplicationLagMonitor(spark, state, CHANGE_FEED)
    monitor.catch_up(changes.stream)
    assert collect_rows(monitor.hours()) == [
        (datetime(2024, 3, 10, 2), 3, 1, 600_000_001, 400_000_000.0)
    ]


def test_late_versions_fill_and_split_gaps(spark, changes, state):
    initial_versions = [
        -(2**31),
        -3,
        1,
        63,
        64,
        66,
        200,
        65_535,
        65_536,
        65_537,
        65_540,
        2**31 - 1,
    ]
    late_versions = [65, 100, 1, 200_000]
    changes.deliver(
        *(
            make_change_event(n, "U", 1, version)
            for n, version in enumerate(initial_versions)
        )
    )
    run_batch_and_fail_before_commit(
        VersionGapTracker(spark, state, CHANGE_FEED), changes.stream
    )
    other_events = [make_change_event(50, "X", 1, 2), make_change_event(51, "I", 2, 5)]
    changes.deliver(
        *(
            make_change_event(n, "U", 1, version)
            for n, version in enumerate(late_versions, 60)
        ),
        *other_events,
    )
    tracker = VersionGapTracker(spark, state, CHANGE_FEED)
    tracker.catch_up(changes.stream)
    versions = sorted({*initial_versions, *late_versions})
    expected = [
        (1, low + 1, high - 1)
        for low, high in zip(versions, versions[1:])
        if high > low + 1
    ]
    assert_same_rows(tracker.holes(), expected)


def test_ledger_matches_full_recompute_after_out_of_order_and_replayed_batches(
    spark, state
):
    initial_rows = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (None, 1, 1), (5, 1, 1)]
    table = Table(
        "t", "target", create_local_df(spark, initial_rows, ROW_SCHEMA), ("id",)
    )
    newer_batch = [
        make_change_event(5, "U", 1, 3),
        make_change_event(6, "D", 2, 3),
        make_change_event(7, "D", 8, 1),
        make_change_event(8, "u", 5, 2),
    ]
    older_batch = [
        make_change_event(1, "U", 1, 2),
        make_change_event(2, "U", 2, 2),
        make_change_event(3, "I", 3, 1),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        ledger = ChecksumLedger(spark, state, table, CHANGE_FEED)
        ledger.take_in(create_local_df(spark, batch, CHANGE_SCHEMA))
    final_df = create_local_df(
        spark, [(1, 1, 3), (3, 1, 1), (None, 1, 1), (5, 1, 1)], ROW_SCHEMA
    )
    assert_same_rows(
        ledger.checksums, collect_rows(hash_chunk_checksums(table.with_rows(final_df)))
    )


def test_findings_close_and_reopen_and_duplicate_run_ids_are_ignored(spark, state):
    runs = [(1, "abc"), (2, "bd"), (2, "xyz"), (3, "ab")]
    for run_id, keys in runs:
        rows = [("t", key, f"status {run_id}") for key in keys]
        log = FindingsLog(spark, state)
        log.record(
            run_id,
            create_local_df(spark, rows, "pair string, row_key string, status string"),
        )
    assert_same_rows(
        log.findings.drop("pair"),
        [
            ("a", None, "status 3", "new", 3),
            ("b", "status 2", "status 3", "open", 3),
            ("c", "status 1", None, "fixed", 2),
            ("d", "status 2", None, "fixed", 3),
        ],
    )
