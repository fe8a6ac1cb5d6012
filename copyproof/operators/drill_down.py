"""Drill down from checksum mismatches to small slices and individual rows for inspection."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import run_in_parallel, union_all
from copyproof.functions.digests import md5_prefix
from copyproof.functions.sql import exprs, string_literal
from copyproof.model import TablePair, flatten_pairs, agg_per_side, union_tables
from copyproof.operators.checksums import CHUNK_MISMATCH_CONDITION
from copyproof.operators.chunking import cut_into_pieces, locate_rows
from copyproof.operators.joins import lookup
from copyproof.operators.rows import row_diff
from copyproof.scratch import MAX_BROADCAST_ROWS, Saved

_SLICE_TOTALS = ("rows_source", "rows_target", "sum_source", "sum_target")


class DrillDownResult(NamedTuple):
    chunks: DataFrame
    bad_rows: DataFrame


def drill_mismatched_chunks(pairs: Sequence[TablePair]) -> DrillDownResult:
    """Classify mismatched chunks by ``cause``: data (rows differ) or shifted (boundaries moved).

    ``bad_rows`` lists the side, chunk and key of rows in mismatched chunks whose key is reported by
    ``row_diff``. Exact duplicates are collapsed into one record and counted in ``row_count``.
    """
    mismatched_keys = Saved(row_diff(pairs).selectExpr("pair", "row_key", "status"))
    tables = flatten_pairs(pairs)
    located_rows = locate_rows(
        tables, lambda t: [f"{t.row_hash} AS row_hash", f"{t.row_key} AS row_key"]
    )
    with_status = lookup(
        located_rows,
        mismatched_keys.rows,
        ["row_key", "pair"],
        "left",
        fits_broadcast=mismatched_keys.fits_broadcast,
        probe=union_tables(tables, lambda t: [f"{t.row_key} AS row_key"]),
    )
    segments = Saved(
        cut_into_pieces(with_status, ["row_key", "status"], keep="status IS NOT NULL")
    ).rows
    mismatched_keys.discard()

    agg_exprs = exprs(
        *agg_per_side("sum(piece_sum)", "chunk_sum"),
        *agg_per_side("sum(piece_rows)", "rows"),
        *agg_per_side("sum(if(status IS NULL, 0, piece_rows))", "bad", "0"),
        "max(if(side = 'source' AND opens_chunk, row_key, NULL)) AS first_key",
        "max(if(side = 'source' AND closes_chunk, row_key, NULL)) AS last_key",
    )
    mismatched_chunks = (
        segments.groupBy("pair", "chunk_id")
        .agg(*agg_exprs)
        .filter(CHUNK_MISMATCH_CONDITION)
    )
    chunks = mismatched_chunks.selectExpr(
        "pair",
        "chunk_id",
        "first_key",
        "last_key",
        "bad_source AS bad_source_rows",
        "bad_target AS bad_target_rows",
        "if(bad_source + bad_target = 0, 'shifted', 'data') AS cause",
    )
    bad_rows = (
        segments.filter("status IS NOT NULL")
        .join(mismatched_chunks, ["pair", "chunk_id"], "left_semi")
        .selectExpr(
            "pair", "side", "chunk_id", "row_key", "status", "piece_rows AS row_count"
        )
    )
    return DrillDownResult(chunks, bad_rows)


def narrow_mismatches(
    pairs: Sequence[TablePair], max_rows: int = 16, max_digits: int = 8
) -> DataFrame:
    """Localize mismatches by recursively splitting each mismatched slice into 16 smaller ones.

    A slice contains the rows whose key hash starts with its ``prefix``. Splitting stops when
    neither side exceeds ``max_rows`` rows or the prefix has ``max_digits`` digits. One scan
    aggregates at the depth where a typical slice is small enough, and the totals are rolled up
    level by level. A second scan is needed only for mismatched slices still too large there.
    """
    if not 1 <= max_digits <= 15:
        raise ValueError("max_digits must be between 1 and 15")
    find_slices = partial(
        _find_mismatched_slices, max_rows=max_rows, max_digits=max_digits
    )
    mismatched = union_all(
        run_in_parallel(pairs[0].source.sparkSession, find_slices, pairs)
    ).selectExpr(
        "pair", "lower(lpad(hex(slice), depth, '0')) AS prefix", *_SLICE_TOTALS, "split"
    )

    split_parents = mismatched.filter("split").selectExpr(
        "pair", "prefix AS parent", "true AS parent_split"
    )
    slices = (
        mismatched.selectExpr("*", "left(prefix, length(prefix) - 1) AS parent")
        .join(split_parents, ["pair", "parent"], "left")
        .selectExpr("*", "parent = '' OR parent_split IS NOT NULL AS reached")
    )
    # Differences can cancel out in a large slice. Prune that slice and all of its descendants.
    pruned = slices.filter("split AND NOT reached").selectExpr(
        "pair AS cut_pair", "prefix AS cut"
    )
    is_descendant = (
        "pair = cut_pair AND left(prefix, 2) = left(cut, 2) AND startswith(prefix, cut)"
    )
    leaves = slices.filter("reached AND NOT split").join(
        pruned, F.expr(is_descendant), "left_anti"
    )
    return leaves.select("pair", "prefix", *_SLICE_TOTALS)


def _find_mismatched_slices(
    pair: TablePair, max_rows: int, max_digits: int
) -> DataFrame:
    def filter_mismatched(slices: DataFrame) -> DataFrame:
        needs_split = f"greatest(rows_source, rows_target) > {max_rows:d} AND depth < {max_digits}"
        return slices.filter(
            "rows_source != rows_target OR sum_source != sum_target"
        ).selectExpr(
            f"{string_literal(pair.name)} AS pair", "*", f"{needs_split} AS split"
        )

    rows = union_tables(
        pair.tables,
        lambda t: [
            f"{md5_prefix(t.row_key, max_digits)} AS leaf",
            f"{t.row_hash} AS row_hash",
        ],
    )
    row_count = max(pair.source.count(), pair.target.count())
    depth = next(
        (d for d in range(1, max_digits) if 2 * row_count <= max_rows * 16**d),
        max_digits,
    )
    sliced_rows = rows.selectExpr(
        "*", f"shiftright(leaf, {4 * (max_digits - depth)}) AS slice"
    )
    is_oversized = f"split AND depth = {depth}"
    upper_levels = Saved(
        filter_mismatched(_roll_up_slices(sliced_rows, depth, 1)),
        f"count_if({is_oversized}) AS crowded",
    )
    if not upper_levels.measures["crowded"]:
        return upper_levels.rows

    oversized_slices = upper_levels.rows.filter(is_oversized).select("slice")
    fits_broadcast = upper_levels.measures["crowded"] <= MAX_BROADCAST_ROWS
    rows_to_split = lookup(
        sliced_rows,
        oversized_slices,
        ["slice"],
        "left_semi",
        fits_broadcast=fits_broadcast,
    )
    lower_levels = _roll_up_slices(
        rows_to_split.withColumn("slice", F.col("leaf")), max_digits, depth + 1
    )
    return upper_levels.rows.union(Saved(filter_mismatched(lower_levels)).rows)


def _roll_up_slices(df: DataFrame, depth: int, min_depth: int) -> DataFrame:
    """Aggregate rows by slice at ``depth``, then roll the totals up each level to ``min_depth``."""
    agg_exprs = exprs(
        *agg_per_side("count(1)", "rows"), *agg_per_side("sum(row_hash)", "sum", "0")
    )
    rollup_exprs = exprs(*(f"sum({name}) AS {name}" for name in _SLICE_TOTALS))
    levels = [df.groupBy("slice").agg(*agg_exprs)]
    for _ in range(depth - min_depth):
        levels.append(
            levels[-1]
            .groupBy(*exprs("shiftright(slice, 4) AS slice"))
            .agg(*rollup_exprs)
        )
    return union_all(
        level.withColumn("depth", F.lit(depth - i)) for i, level in enumerate(levels)
    )
