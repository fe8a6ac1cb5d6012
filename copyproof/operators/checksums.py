"""Chunk checksums that locate differences between source and target without joining rows.

A chunk's checksum is the sum of its row hashes, so it is independent of row order and can be
partially aggregated before the shuffle. The operators group rows by position in key order, by key
hash, or by day. See ``key_ranges`` for chunking by shared key ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from copyproof.functions.digests import hash_chunk
from copyproof.functions.sql import exprs, explode_records
from copyproof.model import (
    SIDES,
    Table,
    TablePair,
    flatten_pairs,
    agg_per_side,
    union_tables,
)
from copyproof.operators.chunking import cut_into_pieces, locate_rows

CHUNK_MISMATCH_CONDITION = (
    "NOT (chunk_sum_source <=> chunk_sum_target AND rows_source <=> rows_target)"
)
COMPARED_CHUNK_SCHEMA = (
    "pair string, chunk_id bigint, chunk_sum_source bigint, chunk_sum_target bigint, "
    "rows_source bigint, rows_target bigint"
)


def chunk_checksums(tables: Sequence[Table]) -> DataFrame:
    """Compute ``chunk_sum`` and ``rows_in_chunk`` for each table's equal-count chunks."""
    return (
        _build_chunk_segments(tables)
        .groupBy("pair", "side", "chunk_id")
        .agg(*exprs("sum(piece_sum) AS chunk_sum", "sum(piece_rows) AS rows_in_chunk"))
    )


def pivot_chunk_checksums(
    pairs: Sequence[TablePair], row_count: int | None = None
) -> DataFrame:
    """Return both sides' checksums and row counts per equal-count chunk, null where missing."""
    return (
        _build_chunk_segments(flatten_pairs(pairs), row_count)
        .groupBy("pair", "chunk_id")
        .agg(
            *exprs(
                *agg_per_side("sum(piece_sum)", "chunk_sum"),
                *agg_per_side("sum(piece_rows)", "rows"),
            )
        )
    )


def unpivot_chunk_checksums(pivoted: DataFrame) -> DataFrame:
    """Convert the output of ``pivot_chunk_checksums`` to the ``chunk_checksums`` format."""
    unpivot_expr = explode_records(
        {
            "side": f"'{side}'",
            "chunk_id": "chunk_id",
            "chunk_sum": f"chunk_sum_{side}",
            "rows_in_chunk": f"rows_{side}",
        }
        for side in SIDES
    )
    return pivoted.selectExpr("pair", unpivot_expr).filter("rows_in_chunk > 0")


def compare_chunks(pairs: Sequence[TablePair]) -> DataFrame:
    """Return equal-count chunks that differ in checksum or row count, or exist on one side only.

    Each side is chunked independently, so one missing row can shift every later chunk.
    """
    return pivot_chunk_checksums(pairs).filter(CHUNK_MISMATCH_CONDITION)


def hash_chunk_checksums(table: Table) -> DataFrame:
    """Compute ``chunk_sum`` and ``rows_in_chunk`` per key-hash chunk. Supports streaming input."""
    rows = table.rows.selectExpr(*_hash_chunk_columns(table))
    agg_exprs = exprs("sum(row_hash) AS chunk_sum", "count(1) AS rows_in_chunk")
    return rows.groupBy("chunk_id").agg(*agg_exprs)


def hash_chunk_compare(pairs: Sequence[TablePair]) -> DataFrame:
    """Return the key-hash chunks that differ.

    This takes one scan and no sort, and a missing row affects only its own chunk.
    """
    rows = union_tables(flatten_pairs(pairs), _hash_chunk_columns)
    agg_exprs = exprs(
        *agg_per_side("sum(row_hash)", "chunk_sum", "0"),
        *agg_per_side("count(1)", "rows"),
    )
    return (
        rows.groupBy("pair", "chunk_id")
        .agg(*agg_exprs)
        .filter(CHUNK_MISMATCH_CONDITION)
    )


def daily_partition_compare(
    pairs: Sequence[TablePair], day_columns: Mapping[str, str]
) -> DataFrame:
    """Compute row counts, checksums and a ``verdict`` per day of each pair's date/time column."""
    rows = union_tables(
        flatten_pairs(pairs),
        lambda t: [
            f"{t.day(day_columns[t.pair])} AS partition_day",
            f"{t.row_hash} AS row_hash",
        ],
    )
    agg_exprs = exprs(
        *agg_per_side("count(1)", "rows"),
        *agg_per_side("sum(row_hash)", "checksum", "0"),
    )
    daily_totals = rows.groupBy("pair", "partition_day").agg(*agg_exprs)
    is_match = "rows_source = rows_target AND checksum_source = checksum_target"
    return daily_totals.selectExpr("*", f"if({is_match}, 'MATCH', 'DIFF') AS verdict")


def _build_chunk_segments(
    tables: Sequence[Table], row_count: int | None = None
) -> DataFrame:
    return cut_into_pieces(
        locate_rows(tables, lambda t: [f"{t.row_hash} AS row_hash"], row_count)
    )


def _hash_chunk_columns(table: Table) -> list[str]:
    return [f"{hash_chunk(table.row_key)} AS chunk_id", f"{table.row_hash} AS row_hash"]
