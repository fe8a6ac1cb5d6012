"""Repair a copy of the target by row or by key range. The compared tables are never modified."""

import json
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import run_in_parallel, create_local_df, get_task_count
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import Table, TablePair
from copyproof.operators.joins import lookup
from copyproof.operators.key_ranges import SourceRanges
from copyproof.operators.matching import as_target_columns
from copyproof.operators.range_search import with_range_number
from copyproof.operators.rows import key_statuses, row_diff
from copyproof.scratch import Saved
from copyproof.sources.filesystem import (
    Location,
    staging_path,
    staged_overwrite,
    result_path,
)
from copyproof.sources.reports import write_report, write_table

_RANGE = "_key_range"
_BOUNDS_FILE = "_bounds.json"
_ACTIONS = ("insert", "delete", "replace")
_REPAIR_SCHEMA = (
    "pair string, keys_inserted bigint, keys_deleted bigint, keys_replaced bigint, "
    "rows_after bigint, checksum_after bigint, keys_still_different bigint"
)
_RELOAD_SCHEMA = (
    "chunk_id bigint, rows_removed bigint, rows_after bigint, chunk_sum_after bigint"
)


def repair_targets(pairs: Sequence[TablePair], output_dir: str) -> DataFrame:
    """Merge a minimal set of corrections into a stored copy of each target, then reconcile it.

    Writes ``corrections/<pair>`` and the table ``repaired/<pair>``. If that table already exists,
    it is used as the starting point. The copy keeps the target's schema, so
    ``keys_still_different`` counts the rows whose values the target's types cannot represent.
    """
    spark = pairs[0].source.sparkSession
    results = run_in_parallel(spark, lambda pair: _repair(pair, output_dir), pairs)
    return create_local_df(spark, results, _REPAIR_SCHEMA)


def _repair(pair: TablePair, output_dir: str) -> tuple:
    spark = pair.source.sparkSession
    path = result_path(f"{output_dir}/repaired", pair.name)
    if Location(spark, path).exists():
        pair = replace(pair, target=spark.read.schema(pair.target.schema).parquet(path))
    action_expr = """CASE status WHEN 'missing' THEN 'insert' WHEN 'extra' THEN 'delete'
        ELSE 'replace' END"""
    corrections = Saved(
        row_diff([pair]).selectExpr("pair", "row_key", f"{action_expr} AS action"),
        *(
            f"count_if(action = '{name}') AS {quote_identifier(name)}"
            for name in _ACTIONS
        ),
    )
    write_report(corrections.rows, f"{output_dir}/corrections", pair.name)

    def join_correction_keys(table: Table, how: str) -> DataFrame:
        keyed_df = table.rows.selectExpr("*", f"{table.row_key} AS _row_key")
        keys_df = corrections.rows.selectExpr("row_key AS _row_key")
        joined_df = lookup(
            keyed_df,
            keys_df,
            ["_row_key"],
            how,
            fits_broadcast=corrections.fits_broadcast,
        )
        return joined_df.drop("_row_key")

    unchanged_df = join_correction_keys(pair.side("target"), "left_anti")
    upserts_df = join_correction_keys(pair.side("source"), "left_semi").selectExpr(
        *as_target_columns(pair)
    )
    repaired_df = write_table(
        unchanged_df.union(upserts_df), f"{output_dir}/repaired", pair.name
    )
    corrections.discard()

    agg_exprs = [
        "coalesce(sum(rows_target), 0)",
        "coalesce(sum(checksum_target), 0)",
        "count(status)",
    ]
    (metrics,) = (
        key_statuses(replace(pair, target=repaired_df).tables)
        .selectExpr(*agg_exprs)
        .collect()
    )
    return (pair.name, *(corrections.measures[name] for name in _ACTIONS), *metrics)


class ReloadResult(NamedTuple):
    """The stored ``copy``, and one row per reloaded range with its before and after totals."""

    copy: DataFrame
    ranges: DataFrame


def reload_mismatched_ranges(pair: TablePair, output_dir: str) -> ReloadResult:
    """Repair a stored copy of the target by reloading its mismatched key ranges from the source.

    The first run writes the copy under the pair's name, partitioned by the source's key ranges, and
    saves the range bounds. Every run compares that copy with the source using those bounds and
    overwrites only the partitions that differ. If a run fails midway, the next run completes it.
    """
    spark, (source, target) = pair.source.sparkSession, pair.tables
    path = result_path(output_dir, pair.name)
    if not Location(spark, path).exists():
        _store_by_range(pair, output_dir)
    bounds = json.loads(Location(spark, f"{path}/{_BOUNDS_FILE}").read_text())
    source_df = with_range_number(source.rows, source.sort_key, bounds, _RANGE)
    reader = spark.read.schema(
        target.rows.withColumn(_RANGE, F.lit(0).cast("long")).schema
    )

    source_totals = _range_totals(source_df, source)
    totals_before = _range_totals(reader.parquet(path), target)
    stale_ids = sorted(
        {range_id for range_id, _ in source_totals.items() ^ totals_before.items()}
    )
    is_stale = F.col(_RANGE).isin(stale_ids)
    with staging_path(spark, path) as staging_dir:
        reload_df = source_df.filter(is_stale).selectExpr(
            *as_target_columns(pair), _RANGE
        )
        _write_by_range(reload_df, target, staging_dir)
        for range_id in stale_ids:
            partition = Location(spark, f"{path}/{_RANGE}={range_id}")
            if range_id in source_totals:
                partition.replace_with(f"{staging_dir}/{_RANGE}={range_id}")
            else:
                partition.set_aside()

    repaired_df = reader.parquet(path)
    totals_after = _range_totals(repaired_df.filter(is_stale), target)
    if mismatched_ids := [
        range_id
        for range_id in stale_ids
        if totals_after.get(range_id) != source_totals.get(range_id)
    ]:
        raise RuntimeError(
            f"ranges {mismatched_ids} of {pair.name} still differ after the reload"
        )
    reload_metrics = [
        (n, totals_before.get(n, (0, 0))[0], *totals_after.get(n, (0, 0)))
        for n in stale_ids
    ]
    return ReloadResult(
        repaired_df.drop(_RANGE), create_local_df(spark, reload_metrics, _RELOAD_SCHEMA)
    )


def _store_by_range(pair: TablePair, output_dir: str) -> None:
    spark, (source, target) = pair.source.sparkSession, pair.tables
    ranges = SourceRanges([source])
    bounds = ranges.bounds[pair.name]
    ranges.discard()
    with staged_overwrite(spark, output_dir, pair.name) as staging_dir:
        target_df = with_range_number(target.rows, target.sort_key, bounds, _RANGE)
        _write_by_range(target_df, target, staging_dir)
        Location(spark, f"{staging_dir}/{_BOUNDS_FILE}").write_text(json.dumps(bounds))


def _write_by_range(df: DataFrame, target: Table, path: str) -> None:
    """Write one Parquet file per range, unless a range is large enough to span several tasks."""
    salt = F.expr(f"xxhash64({target.row_text})")
    repartitioned_df = df.repartitionByRange(
        get_task_count(df.sparkSession), _RANGE, salt
    )
    repartitioned_df.write.parquet(path, partitionBy=_RANGE)


def _range_totals(df: DataFrame, table: Table) -> dict[int, tuple[int, int]]:
    """Return the row count and checksum of each non-empty range."""
    totals_df = df.groupBy(_RANGE).agg(*exprs("count(1)", f"sum({table.row_hash})"))
    return {
        range_id: (count, checksum) for range_id, count, checksum in totals_df.collect()
    }
