"""Canonical representations of the billing tables, for inspecting the exact hash input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.model import TablePair, flatten_pairs, union_tables
from copyproof.operators import normalize


def normalize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target charges with numeric columns as canonical strings."""
    return _render_both_sides(
        tables.pair(spark, data_dir, "charges"), normalize.normalize_numbers
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and timestamps of all invoices as canonical strings."""
    normalized_df = _render_both_sides(
        tables.pair(spark, data_dir, "invoices"), normalize.normalize_timestamps
    )
    return normalized_df.select(
        "side", "invoice_id", "issued_at", "due_on", "updated_at"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string, boolean, binary and array columns of all accounts as canonical strings."""
    normalized_df = _render_both_sides(
        tables.pair(spark, data_dir, "accounts"), normalize.normalize_text
    )
    return normalized_df.drop("parent_id", "credit_limit", "opened_on")


def canonical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row and its key as canonical strings, for all eight tables."""
    return normalize.canonical_rows(flatten_pairs(tables.pairs(spark, data_dir)))


def compute_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-bit hash of each row in all eight tables."""
    return normalize.row_hashes(flatten_pairs(tables.pairs(spark, data_dir)))


def _render_both_sides(
    pair: TablePair, normalize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    normalized_tables = (
        table.with_rows(normalize_fn(table.rows)) for table in pair.tables
    )
    return union_tables(normalized_tables, lambda table: ["*"]).drop("pair")
