"""Pre-load checks that source values fit the target's column lengths and types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
)

from copyproof.frames import create_local_df, union_all
from copyproof.functions.canonical import cell_text, convert_type, get_type_family
from copyproof.functions.sql import string_literal, explode_records, quote_identifier
from copyproof.model import SIDES, Catalog, Table, TablePair
from copyproof.operators.matching import Cell, cells_of

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


def declared_lengths(
    catalog: Catalog, target_schema: str, sources: Sequence[Table]
) -> dict[tuple[str, str], int]:
    """Map each (pair, string column) to its max length in the target table named after the pair."""
    string_columns = [
        (t.pair, f.name)
        for t in sources
        for f in t.fields
        if get_type_family(f.dataType) == "string"
    ]
    target_columns_df = catalog.columns_on("target").filter(
        (F.col("schema_name") == target_schema)
        & F.col("table_name").isin([table.pair for table in sources])
        & F.col("max_length").isNotNull()
    )
    min_limits = (
        target_columns_df.groupBy("table_name", "column_name")
        .min("max_length")
        .collect()
    )
    return {
        (table, column): limit
        for table, column, limit in min_limits
        if (table, column) in string_columns
    }


def is_too_long(column: str, limit: int) -> str:
    """Build a SQL predicate for values longer than ``limit``.

    Trailing spaces are ignored because the target drops them.
    """
    return f"length(rtrim({quote_identifier(column)})) > {limit:d}"


def retyped_cells(pair: TablePair) -> list[Cell]:
    return [
        cell for cell in cells_of(pair) if cell.source.dataType != cell.target.dataType
    ]


def with_conversions(pair: TablePair) -> DataFrame:
    """Return the source with a copy of each retyped column cast to its target type.

    Values that overflow become null. The casts get their own columns because the canonical text
    expression references its input many times and would otherwise repeat the cast.
    """

    def build_cast_expr(cell: Cell) -> str:
        cast_expr = convert_type(
            quote_identifier(cell.name),
            cell.source.dataType,
            cell.target.dataType,
            "try_cast",
        )
        return f"{cast_expr} AS {_converted_column(cell)}"

    return pair.source.selectExpr("*", *map(build_cast_expr, retyped_cells(pair)))


def is_altered(cell: Cell) -> str:
    """Build a SQL predicate for values that overflow or change canonical text in the target type.

    Evaluate it against the output of ``with_conversions``.
    """
    source_type = cell.source.dataType
    target_type = cell.target.dataType
    if _is_widening_cast(source_type, target_type):
        return "false"
    return f"{cell_text(quote_identifier(cell.name), source_type)} != {cell_text(_converted_column(cell), target_type)}"


def check_length_fit(
    catalog: Catalog, target_schema: str, sources: Sequence[Table]
) -> DataFrame:
    """Count source strings that exceed ``declared_lengths``. Unbounded columns are not read."""
    limits = declared_lengths(catalog, target_schema, sources)
    schema = "pair string, column_name string, max_length int, longest int, rows_too_long bigint"
    results = [create_local_df(catalog.columns.sparkSession, [], schema)]
    for table in sources:
        checks = [
            {
                "column_name": string_literal(name),
                "max_length": str(limit),
                "longest": f"max(length(rtrim({quote_identifier(name)})))",
                "rows_too_long": f"count_if({is_too_long(name, limit)})",
            }
            for (pair, name), limit in limits.items()
            if pair == table.pair
        ]
        if checks:
            results.append(
                table.rows.selectExpr(
                    string_literal(table.pair), explode_records(checks)
                )
            )
    return union_all(results)


def check_type_fit(pairs: Sequence[TablePair]) -> DataFrame:
    """For each column whose type changes, count the source values that the new type would alter.

    A value is altered if it overflows or its canonical text changes, e.g. when a timestamp is cast
    to a date. Such rows would mismatch even after a correct load. Only the source is read.
    """

    def build_check(cell: Cell) -> dict[str, str]:
        return {
            "column_name": string_literal(cell.name),
            **{
                f"{side}_type": string_literal(cell.field(side).dataType.simpleString())
                for side in SIDES
            },
            "rows_altered": f"count_if({is_altered(cell)})",
        }

    schema = "pair string, column_name string, source_type string, target_type string, rows_altered long"
    results = [create_local_df(pairs[0].source.sparkSession, [], schema)]
    for pair in pairs:
        if retyped := retyped_cells(pair):
            checks = explode_records(map(build_check, retyped))
            results.append(
                with_conversions(pair).selectExpr(string_literal(pair.name), checks)
            )
    return union_all(results)


def _converted_column(cell: Cell) -> str:
    return quote_identifier(f"_converted_{cell.name}")


def _is_widening_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether this is a lossless integer-to-integer or decimal-to-decimal cast."""
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            0
            <= target_type.scale - source_type.scale
            <= target_type.precision - source_type.precision
        )
    return (
        source_type in _INTEGERS_BY_WIDTH
        and target_type in _INTEGERS_BY_WIDTH[_INTEGERS_BY_WIDTH.index(source_type) :]
    )
