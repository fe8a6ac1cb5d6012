"""A bitmap of marked slices, used to filter rows map-side as they are scanned.

A slice is a bucket ID below ``MAX_SLICES`` derived from a row, such as a hash of its key. With one
bit per slice, packed 64 to a row, the bitmap can be broadcast however many rows were marked.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.functions.sql import exprs, quote_identifier
from copyproof.scratch import MAX_BROADCAST_ROWS, Saved

MAX_SLICES = 64 * MAX_BROADCAST_ROWS

_WORD = "shiftright(_slice, 6)"
_BIT = "shiftleft(1L, CAST(_slice & 63 AS INT))"
_IS_MARKED = f"{_WORD} = _word AND (_marks & {_BIT}) != 0"


def hash_slice(value: str, num_slices: int) -> str:
    """Return SQL for a ``_slice`` column hashing ``value`` into at most ``num_slices`` slices."""
    return f"pmod(xxhash64({value}), {min(max(num_slices, 1), MAX_SLICES)}L) AS _slice"


def build_slice_bitmap(df: DataFrame) -> Saved:
    """Build a bitmap that marks every ``_slice`` value in the DataFrame."""
    grouped_by_word = df.groupBy(*exprs(f"{_WORD} AS _word"))
    return Saved(grouped_by_word.agg(*exprs(f"bit_or({_BIT}) AS _marks")))


def filter_marked_slices(df: DataFrame, slice_expr: str, bitmap: Saved) -> DataFrame:
    """Keep the rows whose slice is marked in the bitmap, without a shuffle."""
    sliced_df = df.selectExpr("*", slice_expr)
    return sliced_df.join(
        F.broadcast(bitmap.rows), F.expr(_IS_MARKED), "left_semi"
    ).drop("_slice")


def null_unless_marked(
    df: DataFrame, columns: Collection[str], slice_expr: str, bitmap: Saved
) -> DataFrame:
    """Set ``columns`` to null in the rows whose slice is not marked, without a shuffle."""
    sliced_df = df.selectExpr("*", slice_expr)
    joined_df = sliced_df.join(F.broadcast(bitmap.rows), F.expr(_IS_MARKED), "left")
    masked_columns = {
        name: F.expr(f"if(_word IS NULL, NULL, {quote_identifier(name)})")
        for name in columns
    }
    return joined_df.withColumns(masked_columns).drop("_slice", "_word", "_marks")
