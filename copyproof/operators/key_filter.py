"""A Bloom filter of a table's keys, stored as a DataFrame so that it scales with the table.

It is a blocked filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight words
and sets one bit in each. At two bytes per key, the false positive rate is about 0.1%.
Use it for long or sparse keys. ``key_bitmap`` is cheaper for sequential integers.
"""

from pyspark.sql import DataFrame

from copyproof.functions.sql import any_null, exprs
from copyproof.model import Table

KEYS_PER_BLOCK = 32
_WORDS = range(8)


def build_key_filter(table: Table) -> DataFrame:
    """Build a Bloom filter with one row per block.

    Every row stores the block count in ``blocks``, so the filter is self-contained.
    """
    num_blocks = table.rows.count() // KEYS_PER_BLOCK + 1
    non_null_df = table.rows.filter(
        f"NOT {any_null(field.name for field in table.key_fields)}"
    )
    word_aggs = (f"bit_or({_bit_mask(word)}) AS word_{word}" for word in _WORDS)
    return (
        non_null_df.selectExpr(*_hash_position_exprs(table, num_blocks))
        .groupBy("block")
        .agg(*exprs(f"{num_blocks}L AS blocks", *word_aggs))
    )


def keys_not_in_filter(table: Table, filter_df: DataFrame) -> DataFrame:
    """Return the key columns of rows that are definitely absent from the filter's table."""
    first_block = filter_df.select("blocks").first()
    key_columns = ", ".join(map(table.column, table.keys))
    probe_df = table.rows.selectExpr(
        f"struct({key_columns}) AS key",
        *_hash_position_exprs(table, first_block.blocks if first_block else 1),
    )
    all_bits_set = " AND ".join(
        f"(word_{word} & {_bit_mask(word)}) != 0" for word in _WORDS
    )
    missing_df = probe_df.join(filter_df, "block", "left").filter(
        f"({all_bits_set}) IS NOT TRUE"
    )
    return missing_df.select("key.*")


def _hash_position_exprs(table: Table, num_blocks: int) -> list[str]:
    return [
        f"pmod(xxhash64(0, {table.row_key}), {num_blocks}L) AS block",
        f"xxhash64(1, {table.row_key}) AS bits",
    ]


def _bit_mask(word: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bits, {6 * word}) & 63 AS INT))"
