"""Tests for file formats, result storage, versioned tables and the shared scratch directory."""

import math
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from copyproof.frames import run_in_parallel, create_local_df
from copyproof.plans.file_copies import export_files
from copyproof.scratch import Saved, scratch_scope, get_scratch_root
from copyproof.sources.filesystem import Location, result_path
from copyproof.sources.reports import write_table
from copyproof.sources.versioned import VersionedTable
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#x",
    "é∅\U0001f600",
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "\t", "\0"]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 1e-300, None]
EDGE_CASE_SCHEMA = (
    "text string, number double, at timestamp_ntz, day date, money decimal(14,2)"
)
EDGE_CASE_ROWS = [
    (
        text,
        EDGE_CASE_NUMBERS[n % 5],
        datetime(2024, 3, 10, 2, 30, 0, n),
        date(2199, 12, 31),
        Decimal(-n),
    )
    for n, text in enumerate(EDGE_CASE_STRINGS)
] + [(None,) * 5]


@pytest.mark.parametrize("storage", ["csv", "json", "orc"])
def test_edge_case_values_round_trip_in_each_format(spark, tmp_path, storage):
    source_df = create_local_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).coalesce(2)
    result_df = export_files(source_df, str(tmp_path), storage)
    assert_same_rows(result_df, [(*row, None) for row in EDGE_CASE_ROWS])


@pytest.mark.parametrize("name", ["", "..", "a/b", "_earlier"])
def test_result_path_rejects_unsafe_or_reserved_names(tmp_path, name):
    with pytest.raises(ValueError):
        result_path(str(tmp_path), name)


def test_write_table_preserves_existing_data_until_overwrite_succeeds(spark, tmp_path):
    initial_df = write_table(spark.range(2), str(tmp_path), "t")
    updated_df = write_table(initial_df.selectExpr("id + 1 AS id"), str(tmp_path), "t")
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            updated_df.filter("raise_error('on purpose') IS NULL"), str(tmp_path), "t"
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/t"), [(1,), (2,)])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_earlier", "t"]


def test_versioned_writes_are_idempotent_and_survive_compaction(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(
            spark,
            str(tmp_path),
            lambda df: df.selectExpr("sum(id) AS id"),
            compact_after=2,
        )

    # Simulate a job that fails mid-write, leaving a directory without a _SUCCESS marker.
    spark.range(100, 101).write.parquet(f"{tmp_path}/0000000001-batch-dead")
    (tmp_path / "0000000001-batch-dead" / "_SUCCESS").unlink()
    assert not open_table().exists

    added = [
        open_table().add(spark.range(n, n + 1, numPartitions=1), n)
        for n in (0, 1, 1, 2, 3, 0)
    ]
    assert added == [True, True, False, True, True, False]
    assert collect_rows(open_table().read()) == [(6,)]
    assert collect_rows(open_table().read_last_batch()) == [(3,)]
    assert open_table().read_unmerged().count() == 2


def test_scratch_scope_deletes_only_tracked_tables(spark):
    preexisting = Saved(spark.range(1))
    with scratch_scope() as tracked_tables:
        intermediate, result = run_in_parallel(
            spark, Saved, [spark.range(1), spark.range(1)]
        )
        tracked_tables.remove(result)
        files = [
            table.rows.inputFiles()[0] for table in (preexisting, intermediate, result)
        ]
    assert [Location(spark, path).exists() for path in files] == [True, False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_scratch_root(session) == "hdfs:///shared"
