"""Compare source and target column statistics to detect differences without matching rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from copyproof.frames import union_all
from copyproof.functions.canonical import get_type_family, value_text
from copyproof.functions.digests import fingerprint
from copyproof.functions.sql import (
    exprs,
    string_literal,
    explode_records,
    quote_identifier,
)
from copyproof.model import Table, TablePair, flatten_pairs, agg_per_side, union_tables


def column_profile_compare(pairs: Sequence[TablePair]) -> DataFrame:
    """Return the null count, exact distinct count, max length, min and max per column and side.

    A column's ``verdict`` is MATCH if all five metrics are equal in the source and target.
    """
    tables = flatten_pairs(pairs)
    profiles = union_all(map(_min_max_stats, tables)).join(
        _distinct_stats(tables), ["pair", "side", "place"], "left"
    )
    metrics = "struct(null_rows, distinct_values, longest, min_text, max_text)"
    window = "OVER (PARTITION BY pair, lower(column_name))"
    metrics_match = (
        f"count(1) {window} = 2 AND min({metrics}) {window} = max({metrics}) {window}"
    )
    return profiles.selectExpr(
        "pair",
        "column_name",
        "side",
        "null_rows",
        "coalesce(distinct_values, 0) AS distinct_values",
        "longest",
        "min_text",
        "max_text",
        f"if({metrics_match}, 'MATCH', 'DIFF') AS verdict",
    )


def value_frequency_drift(
    pairs: Sequence[TablePair], categorical_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each pair's categorical values whose counts differ between source and target."""

    def unpivot_exprs(table: Table) -> list[str]:
        records = (
            {"column_name": string_literal(name), "value_text": table.text(name)}
            for name in categorical_columns[table.pair]
        )
        return [explode_records(records)]

    counts = (
        union_tables(flatten_pairs(pairs), unpivot_exprs)
        .groupBy("pair", "column_name", "value_text")
        .agg(*exprs(*agg_per_side("count(1)", "rows")))
    )
    return counts.filter("rows_source != rows_target").selectExpr(
        "*",
        """CASE
            WHEN rows_source = 0 THEN 'appeared'
            WHEN rows_target = 0 THEN 'vanished'
            WHEN rows_target > rows_source THEN 'grew'
            ELSE 'shrank' END AS drift""",
    )


def _min_max_stats(table: Table) -> DataFrame:
    """Compute the null count, min and max per column. Numbers and times use native ordering."""
    aggregates, records = [], []
    for index, field in enumerate(table.fields):
        value = quote_identifier(field.name)
        data_type = field.dataType
        use_native_order = get_type_family(data_type) in ("number", "time")
        sort_expr = value if use_native_order else value_text(value, data_type)
        record = {"place": str(index), "column_name": string_literal(field.name)}
        aggregates.append(f"count_if({value} IS NULL) AS nulls_{index}")
        record["null_rows"] = f"nulls_{index}"
        for agg_name in ("min", "max"):
            alias = f"{agg_name}_{index}"
            aggregates.append(f"{agg_name}({sort_expr}) AS {alias}")
            record[f"{agg_name}_text"] = (
                value_text(alias, data_type) if use_native_order else alias
            )
        records.append(record)
    stats = table.with_rows(table.rows.selectExpr(*aggregates))
    return union_tables([stats], lambda _: [explode_records(records)])


def _distinct_stats(tables: Sequence[Table]) -> DataFrame:
    """Compute the distinct count and max length per column, shuffling fingerprints, not text."""

    def text_array_exprs(table: Table) -> list[str]:
        text_exprs = (
            value_text(quote_identifier(field.name), field.dataType)
            for field in table.fields
        )
        return [f"array({', '.join(text_exprs)}) AS texts"]

    # With plain posexplode, Spark would build each array twice, once to check whether it is empty.
    return (
        union_tables(tables, text_array_exprs)
        .selectExpr("pair", "side", "posexplode_outer(texts) AS (place, text)")
        .filter("text IS NOT NULL")
        .selectExpr(
            "pair", "side", "place", "length(text) AS size", *fingerprint("text")
        )
        .distinct()
        .groupBy("pair", "side", "place")
        .agg(*exprs("count(1) AS distinct_values", "max(size) AS longest"))
    )
