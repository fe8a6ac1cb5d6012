"""Convert entire tables to canonical form."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from copyproof.functions.canonical import cell_text, get_type_family
from copyproof.functions.sql import quote_identifier
from copyproof.model import Table, union_tables


def normalize_numbers(rows: DataFrame) -> DataFrame:
    """Format every numeric column as plain decimal text, rounded to nine places."""
    return _normalize_columns(rows, {"number"})


def normalize_timestamps(rows: DataFrame) -> DataFrame:
    """Format every date and time column as ISO text, truncated to milliseconds."""
    return _normalize_columns(rows, {"time"})


def normalize_text(rows: DataFrame) -> DataFrame:
    """Trim padding from string columns and format booleans, bytes and nested types as text."""
    return _normalize_columns(rows, {"string", "other"})


def canonical_rows(tables: Iterable[Table]) -> DataFrame:
    """Return the ``row_key`` and ``canonical_row`` of each row."""
    return union_tables(
        tables, lambda t: [f"{t.row_key} AS row_key", f"{t.row_text} AS canonical_row"]
    )


def row_hashes(tables: Iterable[Table]) -> DataFrame:
    """Return the ``row_key`` and signed 32-bit ``row_hash`` of each row."""
    return union_tables(
        tables, lambda t: [f"{t.row_key} AS row_key", f"{t.row_hash} AS row_hash"]
    )


def _normalize_columns(rows: DataFrame, type_families: Collection[str]) -> DataFrame:
    columns = []
    for field in rows.schema:
        name = quote_identifier(field.name)
        should_normalize = get_type_family(field.dataType) in type_families
        columns.append(
            f"{cell_text(name, field.dataType)} AS {name}" if should_normalize else name
        )
    return rows.selectExpr(*columns)
