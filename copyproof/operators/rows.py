"""Row-level comparison.

Source and target are unioned and grouped instead of joined. Only keys and fingerprints are
shuffled, and partial aggregation reduces even a heavily skewed key to one row per task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from copyproof.frames import run_in_parallel
from copyproof.functions.digests import FINGERPRINT, fingerprint, row_hash
from copyproof.functions.sql import exprs, string_literal, quote_identifier
from copyproof.model import Table, TablePair, flatten_pairs, agg_per_side, union_tables
from copyproof.operators.normalize import canonical_rows
from copyproof.operators.slice_marks import (
    hash_slice,
    filter_marked_slices,
    build_slice_bitmap,
)

ROWS_PER_SLICE = 16


def key_statuses(tables: Iterable[Table]) -> DataFrame:
    """Return the ``status``, row counts and checksums for every key on either side.

    ``status`` is null for matching keys. Spark computes the checksums only if they are used.
    """
    rows = canonical_rows(tables).selectExpr(
        "pair",
        "side",
        "row_key",
        f"{row_hash('canonical_row')} AS row_hash",
        *fingerprint("canonical_row"),
    )
    # Two equal fingerprints XOR to zero.
    differs = " OR ".join(f"bit_xor({half}) != 0" for half in FINGERPRINT)
    aggregates = exprs(
        *agg_per_side("count(1)", "rows"),
        *agg_per_side("sum(row_hash)", "checksum", "0"),
        f"{differs} AS differs",
    )
    return (
        rows.groupBy("pair", "row_key")
        .agg(*aggregates)
        .selectExpr(
            "pair",
            "row_key",
            """CASE
                WHEN rows_target = 0 THEN 'missing'
                WHEN rows_source = 0 THEN 'extra'
                WHEN rows_source > 1 OR rows_target > 1 THEN 'duplicated'
                WHEN differs THEN 'changed' END AS status""",
            "* EXCEPT (pair, row_key, differs)",
        )
    )


def row_diff(pairs: Sequence[TablePair]) -> DataFrame:
    """Return the keys that are missing, extra, duplicated or changed between source and target."""
    return _find_mismatched_keys(flatten_pairs(pairs))


def prefiltered_row_diff(pairs: Sequence[TablePair]) -> DataFrame:
    """Return the same result as ``row_diff``, optimized for tables with few mismatches.

    The first scan sums fingerprints over slices of a few dozen rows, and the second shuffles only
    the rows of slices whose sums differ. Adjacent integer keys share a slice, which allows partial
    aggregation before the shuffle. If most slices contain a mismatch, the first scan is wasted.
    """
    spark = pairs[0].source.sparkSession
    return _find_mismatched_keys(
        table
        for tables in run_in_parallel(spark, _filter_mismatched_slices, pairs)
        for table in tables
    )


def keyless_diff(pair: TablePair) -> DataFrame:
    """Return the canonical rows whose counts differ between source and target."""
    rows = union_tables(
        pair.tables, lambda table: [f"{table.row_text} AS canonical_row"]
    )
    counts = rows.groupBy("canonical_row").agg(
        *exprs(*agg_per_side("count(1)", "rows"))
    )
    return counts.filter("rows_source != rows_target")


def compare_by_owner(pairs: Sequence[TablePair], owner_col: str) -> DataFrame:
    """Check whether source and target rows match in every table, per value of ``owner_col``.

    Returns one ``<pair>_equal`` flag per pair, and ``ready`` if all are true. Row multisets are
    compared by fingerprint sums, so a large owner's rows are never shuffled to a single task.
    """
    rows = union_tables(
        flatten_pairs(pairs),
        lambda t: [f"{t.column(owner_col)} AS owner", f"{t.row_text} AS row_text"],
    )
    fingerprints = rows.filter("owner IS NOT NULL").selectExpr(
        "pair", "side", "owner", *fingerprint("row_text")
    )
    flags = {
        quote_identifier(f"{p.name}_equal"): _multisets_equal(
            f"pair = {string_literal(p.name)}"
        )
        for p in pairs
    }
    owners = fingerprints.groupBy("owner").agg(
        *exprs(
            *agg_per_side("count(1)", "rows"),
            *(f"{condition} AS {flag}" for flag, condition in flags.items()),
        )
    )
    return owners.selectExpr(
        f"owner AS {quote_identifier(owner_col)}",
        "* EXCEPT (owner)",
        f"{' AND '.join(flags)} AS ready",
    )


def _filter_mismatched_slices(pair: TablePair) -> list[Table]:
    """Filter both sides to the slices whose fingerprint sums differ."""
    num_slices = pair.source.count() // ROWS_PER_SLICE + 1
    has_integer_key = all(
        isinstance(t.key_fields[0].dataType, IntegralType) for t in pair.tables
    )

    def slice_expr(table: Table) -> str:
        slice_key = (
            f"{table.column(table.keys[0])} DIV {ROWS_PER_SLICE}"
            if has_integer_key
            else table.row_key
        )
        return hash_slice(slice_key, num_slices)

    bitmap = build_slice_bitmap(
        union_tables(
            pair.tables,
            lambda table: [slice_expr(table), f"{table.row_text} AS row_text"],
        )
        .selectExpr("side", "_slice", *fingerprint("row_text"))
        .groupBy("_slice")
        .agg(*exprs(f"{_multisets_equal()} AS balanced"))
        .filter("NOT balanced")
    )
    return [
        t.with_rows(filter_marked_slices(t.rows, slice_expr(t), bitmap))
        for t in pair.tables
    ]


def _find_mismatched_keys(tables: Iterable[Table]) -> DataFrame:
    mismatches = key_statuses(tables).filter("status IS NOT NULL")
    return mismatches.drop("checksum_source", "checksum_target")


def _multisets_equal(condition: str = "true") -> str:
    """Return an aggregate that checks whether source and target fingerprint sums are equal."""
    sign = f"CASE WHEN NOT ({condition}) THEN 0 WHEN side = 'source' THEN 1 ELSE -1 END"
    # Sum fingerprints in 32-bit parts to avoid overflow.
    parts = [
        f"shiftright(shiftleft({half}, {shift}), 32)"
        for half in FINGERPRINT
        for shift in (0, 32)
    ]
    return " AND ".join(f"sum({sign} * {part}) = 0" for part in parts)
