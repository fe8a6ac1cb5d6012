"""Helpers for safely building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a string literal. Dollar signs are escaped because Spark substitutes ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    args = ", ".join(
        f"{string_literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({args})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an expression that explodes each input row into one row per record."""
    return f"inline(array({', '.join(map(record, records))}))"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any of the columns is null."""
    return (
        "(" + " OR ".join(f"{quote_identifier(name)} IS NULL" for name in columns) + ")"
    )


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that don't accept SQL."""
    return [F.expr(expression) for expression in expressions]
