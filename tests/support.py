"""Helpers for building small DataFrames and comparing results."""

import csv
import hashlib
import math
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from copyproof import TablePair
from copyproof.frames import create_local_df


def make_pair(
    spark: SparkSession,
    schema: str,
    source_rows: list,
    target_rows: list,
    keys=("id",),
    **options,
) -> TablePair:
    dfs = (create_local_df(spark, rows, schema) for rows in (source_rows, target_rows))
    return TablePair("t", *dfs, keys, **options)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples of plain Python values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table | list, expected: list) -> None:
    """Assert that rows are equal as multisets, with float tolerance and NaN equal to NaN."""
    actual_counts = Counter(
        map(
            _normalize_value,
            actual if isinstance(actual, list) else collect_rows(actual),
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    extra, missing = (
        sorted(
            diff.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(extra) == len(missing) and all(map(_nearly_equal, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "an empty result proves nothing"
    assert result.column_names == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def row_hash(text: str) -> int:
    return int.from_bytes(hashlib.md5(text.encode()).digest()[:4], signed=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return its metrics, summed across stages.

    The keys are ``rows_read``, ``rows_shuffled``, ``bytes_shuffled`` and ``bytes_returned``.
    """
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = context.statusStore().jobsList(None)
        return max(map(int, jobs.head().stageIds().mkString(",").split(","))) + 1

    spark.range(1).count()
    first_stage_id = get_next_stage_id()
    action()
    spark.range(0, 1, 1, 1).filter("id < 0").collect()
    totals = Counter()
    # Long sessions evict skipped stages first, even recent ones. They ran no tasks, so ignore them.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id() - 1),
    )
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        totals.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
            bytes_returned=stage.resultSize(),
        )
    return totals


def read_report_rows(folder: Path) -> list[dict[str, str]]:
    """Read a report with the standard CSV reader. Require at least one file, each with a header."""
    files = sorted(folder.glob("*.csv"))
    assert files
    rows = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames
            rows += reader
    return rows


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _nearly_equal(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(one, other)
    )
