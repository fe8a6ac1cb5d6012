"""Infer source-to-target column mappings by comparing column values."""

from fractions import Fraction

from pyspark.sql import DataFrame

from copyproof.frames import create_local_df, get_task_count
from copyproof.functions.canonical import NULL_TOKEN
from copyproof.functions.sql import any_null, exprs
from copyproof.model import Table

_MAPPING_SCHEMA = (
    "source_column string, target_column string, status string, "
    "compared bigint, agreeing bigint, agreement double"
)


def infer_column_mapping(
    source: Table, target: Table, min_agreement: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Greedily match non-key columns by highest agreement, and list any unmatched columns.

    Only rows whose key has no nulls and occurs exactly once on each side are used. For each column
    pair, ``compared`` counts rows where either value is non-null, and ``agreeing`` counts those
    with equal canonical text. All column pairs are evaluated and counted in a single pass.
    """
    columns = [
        [f.name for f in t.fields if f not in t.key_fields] for t in (source, target)
    ]
    source_df, target_df = (
        _unique_key_rows(table, cols) for table, cols in zip((source, target), columns)
    )
    match_counts = (
        source_df.join(target_df.withColumnRenamed("texts", "new_texts"), "row_key")
        .repartition(get_task_count(source.rows.sparkSession), "row_key")
        .selectExpr("new_texts", "posexplode(texts) AS (old_place, text)")
        .selectExpr(
            "old_place", "text", "posexplode(new_texts) AS (new_place, new_text)"
        )
        .filter("text = new_text")
        .groupBy("old_place", "new_place")
        .agg(
            *exprs(
                f"count_if(text = '{NULL_TOKEN}')", f"count_if(text != '{NULL_TOKEN}')"
            )
        )
    )
    counts = {(row[0], row[1]): row[2:] for row in match_counts.collect()}
    row_count = counts.get((0, 0), [0])[0]
    candidates = sorted(
        (
            -Fraction(agreeing, row_count - nulls),
            columns[0][i - 1],
            columns[1][j - 1],
            nulls,
            agreeing,
        )
        for (i, j), (nulls, agreeing) in counts.items()
        if agreeing and agreeing >= min_agreement * (row_count - nulls)
    )

    unmatched_source = set(columns[0])
    unmatched_target = set(columns[1])
    rows = []
    for _, source_col, target_col, nulls, agreeing in candidates:
        if source_col in unmatched_source and target_col in unmatched_target:
            unmatched_source.remove(source_col)
            unmatched_target.remove(target_col)
            compared = row_count - nulls
            rows.append(
                (
                    source_col,
                    target_col,
                    "paired",
                    compared,
                    agreeing,
                    agreeing / compared,
                )
            )
    rows += [
        (name, None, "source_only", None, None, None)
        for name in sorted(unmatched_source)
    ]
    rows += [
        (None, name, "target_only", None, None, None)
        for name in sorted(unmatched_target)
    ]
    return create_local_df(source.rows.sparkSession, rows, _MAPPING_SCHEMA)


def _unique_key_rows(table: Table, columns: list[str]) -> DataFrame:
    """Return an array of canonical values for each row with a unique, non-null key.

    The array starts with a null sentinel, so matches at position (0, 0) count all joined rows.
    """
    text_exprs = ", ".join([f"'{NULL_TOKEN}'", *map(table.text, columns)])
    return (
        table.rows.filter(f"NOT {any_null(field.name for field in table.key_fields)}")
        .selectExpr(f"{table.row_key} AS row_key", f"array({text_exprs}) AS texts")
        .groupBy("row_key")
        .agg(*exprs("count(1) AS copies", "any_value(texts) AS texts"))
        .filter("copies = 1")
        .drop("copies")
    )
