"""Exact row counts, the cheapest source-to-target check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from copyproof.functions.sql import exprs
from copyproof.model import Table, agg_per_side, union_tables


def row_counts(tables: Sequence[Table]) -> DataFrame:
    """Return ``rows_exact`` per pair and side (0 for an empty table) without reading columns."""
    return union_tables(tables, lambda table: ["count(1) AS rows_exact"])


def compare_counts(counts: DataFrame) -> DataFrame:
    """Pivot the output of ``row_counts`` by side and add a ``verdict`` of MATCH or DIFF."""
    pivoted = counts.groupBy("pair").agg(
        *exprs(*agg_per_side("sum(rows_exact)", "rows"))
    )
    return pivoted.selectExpr(
        "*", "if(rows_source = rows_target, 'MATCH', 'DIFF') AS verdict"
    )


def checksum_eligibility(
    compared_counts: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Flag pairs from ``compare_counts`` with at most ``max_rows`` source rows as ``eligible``."""
    is_eligible = "true" if max_rows is None else f"rows_source <= {max_rows:d}"
    return compared_counts.selectExpr("*", f"{is_eligible} AS eligible")
