"""Infer undeclared candidate keys and foreign keys from the data."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from copyproof.frames import run_in_parallel, create_local_df
from copyproof.functions.canonical import concat_canonical_text, value_text
from copyproof.functions.sql import (
    any_null,
    exprs,
    string_literal,
    explode_records,
    quote_identifier,
)
from copyproof.model import Table, union_tables
from copyproof.operators.sketches import (
    distinct_estimate,
    non_null_count,
    tree_aggregate,
)

# For a true key, an estimate this far below the row count is off by over twenty standard errors.
_MIN_DISTINCT_RATIO = 0.8


def candidate_keys(tables: Sequence[Table]) -> DataFrame:
    """Find the minimal sets of one or two columns that are non-null and unique as canonical text.

    Approximate distinct counts prune the sets that are clearly not unique, which is nearly all of
    them. The rest are verified exactly against all rows.
    """
    spark = tables[0].rows.sparkSession
    keys_per_table = run_in_parallel(spark, _find_minimal_keys, tables)
    return create_local_df(
        spark,
        [
            (t.pair, ",".join(key), len(key))
            for t, keys in zip(tables, keys_per_table)
            for key in keys
        ],
        "pair string, key_columns string, width int",
    )


def _find_minimal_keys(table: Table) -> list[tuple[str, ...]]:
    row_count, cardinalities = _estimate_cardinalities(
        table, [(name,) for name in table.rows.columns]
    )

    def may_be_unique(cardinality: int) -> bool:
        return cardinality + 2 >= _MIN_DISTINCT_RATIO * row_count

    keys = _filter_unique_sets(
        table,
        [
            columns
            for columns, cardinality in cardinalities.items()
            if may_be_unique(cardinality)
        ],
    )
    non_unique_sets = [columns for columns in cardinalities if columns not in keys]
    column_pairs = [
        a + b
        for a, b in combinations(non_unique_sets, 2)
        if may_be_unique(cardinalities[a] * cardinalities[b])
    ]
    if column_pairs:
        _, cardinalities = _estimate_cardinalities(table, column_pairs)
        keys += _filter_unique_sets(
            table,
            [
                columns
                for columns, cardinality in cardinalities.items()
                if may_be_unique(cardinality)
            ],
        )
    return keys


def _estimate_cardinalities(
    table: Table, column_sets: list[tuple[str, ...]]
) -> tuple[int, dict[tuple[str, ...], int]]:
    """Return the row count and the approximate distinct count of each column set without nulls."""
    column_names = list(
        dict.fromkeys(name for columns in column_sets for name in columns)
    )
    canonical_df = table.rows.selectExpr(
        *(
            f"{value_text(quote_identifier(n), table.field(n).dataType)} AS {quote_identifier(n)}"
            for n in column_names
        )
    )
    aggregates = {"row_count": non_null_count("1")}
    for index, columns in enumerate(column_sets):
        aggregates[f"filled_{index}"] = non_null_count(
            f"if({any_null(columns)}, NULL, 1)"
        )
        aggregates[f"size_{index}"] = distinct_estimate(
            f"xxhash64({', '.join(map(quote_identifier, columns))})"
        )
    row_count, *metrics = tree_aggregate(canonical_df, aggregates).collect()[0]
    stats = zip(column_sets, metrics[::2], metrics[1::2])
    return row_count, {
        columns: cardinality
        for columns, non_null_rows, cardinality in stats
        if non_null_rows == row_count
    }


def _filter_unique_sets(
    table: Table, column_sets: list[tuple[str, ...]]
) -> list[tuple[str, ...]]:
    if not column_sets:
        return []
    key_exprs = ", ".join(
        concat_canonical_text(map(table.field, columns)) for columns in column_sets
    )
    counts_df = (
        table.rows.selectExpr(f"posexplode(array({key_exprs}))")
        .groupBy("pos", "col")
        .count()
    )
    non_unique_indices = {
        row.pos
        for row in counts_df.filter("count > 1").select("pos").distinct().collect()
    }
    return [
        columns
        for index, columns in enumerate(column_sets)
        if index not in non_unique_indices
    ]


def infer_foreign_keys(tables: Sequence[Table], min_percent: int = 99) -> DataFrame:
    """Count each column's distinct values that occur in each single-column key of the same type.

    All columns are shuffled once, by value, and a bitmask records which columns contain each value.
    Counting the masks gives the overlap of every child and parent without a join per combination.
    """
    parents = [(table, table.key_fields[0]) for table in tables if len(table.keys) == 1]
    key_types = {field.dataType for _, field in parents}
    columns = [
        (t, field) for t in tables for field in t.fields if field.dataType in key_types
    ]
    word_columns = [f"word_{index}" for index in range(len(columns) // 64 + 1)]

    def build_unpivot_exprs(table: Table) -> list[str]:
        return [
            explode_records(
                {
                    "bit": str(bit),
                    "value": f"CAST({table.column(field.name)} AS STRING)",
                }
                for bit, (column_table, field) in enumerate(columns)
                if column_table is table
            )
        ]

    mask_counts_df = (
        union_tables(dict.fromkeys(table for table, _ in columns), build_unpivot_exprs)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(
            *exprs(
                *(
                    f"bit_or(if(bit DIV 64 = {index}, shiftleft(1L, bit % 64), 0)) AS {word}"
                    for index, word in enumerate(word_columns)
                )
            )
        )
        .groupBy(*word_columns)
        .count()
    )

    def count_common_values(*table_fields: tuple) -> str:
        bit_positions = (
            divmod(columns.index(table_field), 64) for table_field in table_fields
        )
        all_bits_set = " * ".join(
            f"getbit({word_columns[word]}, {bit})" for word, bit in bit_positions
        )
        return f"coalesce(sum(count * {all_bits_set}), 0)"

    overlaps_expr = explode_records(
        {
            "child_pair": string_literal(child[0].pair),
            "child_column": string_literal(child[1].name),
            "parent_pair": string_literal(parent[0].pair),
            "child_values": count_common_values(child),
            "found_values": count_common_values(child, parent),
        }
        for parent in parents
        for child in columns
        if child != parent and child[1].dataType == parent[1].dataType
    )
    return mask_counts_df.selectExpr(overlaps_expr).selectExpr(
        "*",
        f"child_values > 0 AND found_values * 100 >= child_values * {min_percent} AS suggested",
    )
