"""An exact bitmap of a table's keys, for keys that include a dense integer column.

Each bitmap row covers 64 consecutive values of that column, one bit per value. If a table is stored
roughly in key order, partial aggregation reduces its rows before the shuffle, both when building
the bitmap and when probing it. Use ``key_filter`` for other keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from copyproof.functions.sql import any_null, exprs
from copyproof.model import Table


def build_key_bitmap(table: Table, dense_key: str | None = None) -> DataFrame:
    """Build one ``_mask`` per ``_block`` of the dense key and value of the other key columns.

    ``dense_key`` defaults to the column that yields the fewest rows. Keys with nulls are excluded.
    """
    dense_key = dense_key or _find_densest_key(table)
    bit_expr = f"shiftleft(1L, CAST({table.column(dense_key)} & 63 AS INT))"
    block_expr, *other_keys = _bitmap_join_keys(table, dense_key)
    return (
        table.rows.filter(f"NOT {any_null(field.name for field in table.key_fields)}")
        .groupBy(*exprs(f"{block_expr} AS _block", *other_keys))
        .agg(*exprs(f"bit_or({bit_expr}) AS _mask"))
    )


def keys_not_in_bitmap(table: Table, bitmap_df: DataFrame) -> DataFrame:
    """Return the exact set of distinct keys missing from the bitmap, excluding keys with nulls."""
    join_keys = bitmap_df.columns[:-1]
    (dense_key,) = (
        key for key in table.keys if key.lower() not in map(str.lower, join_keys)
    )
    return (
        build_key_bitmap(table, dense_key)
        .join(bitmap_df.toDF(*join_keys, "_present"), join_keys, "left")
        .selectExpr("*", "_mask & ~coalesce(_present, 0L) AS _lost")
        .filter("_lost != 0")
        .selectExpr(
            "*",
            "explode(filter(sequence(0, 63), bit -> getbit(_lost, bit) = 1)) AS _bit",
        )
        .selectExpr("*", f"shiftleft(_block, 6) + _bit AS {table.column(dense_key)}")
        .selectExpr(*map(table.column, table.keys))
    )


def _find_densest_key(table: Table) -> str:
    integer_keys = [
        key for key in table.keys if isinstance(table.field(key).dataType, IntegralType)
    ]
    if not integer_keys:
        raise TypeError(f"the key of {table.pair} has no integer column")
    if len(integer_keys) == 1:
        return integer_keys[0]
    size_exprs = (
        f"approx_count_distinct(xxhash64({', '.join(_bitmap_join_keys(table, key))}))"
        for key in integer_keys
    )
    return min(zip(table.rows.selectExpr(*size_exprs).first(), integer_keys))[1]


def _bitmap_join_keys(table: Table, dense_key: str) -> list[str]:
    block_expr = f"shiftright(CAST({table.column(dense_key)} AS BIGINT), 6)"
    return [block_expr, *(table.column(key) for key in table.keys if key != dense_key)]
