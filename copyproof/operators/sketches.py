"""Estimates from sketches that are built in a single scan, without shuffling the input rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegralType, StructField

from copyproof.frames import create_local_df, union_all
from copyproof.functions.canonical import value_text
from copyproof.functions.sql import (
    exprs,
    string_literal,
    explode_records,
    quote_identifier,
)
from copyproof.model import Table, TablePair, flatten_pairs, agg_per_side, union_tables
from copyproof.operators.range_search import with_range_number

_MERGE_BUCKETS = 256


class Summary(NamedTuple):
    """An input expression with SQL templates for its partial and final aggregates."""

    value: str
    build: str
    merge: str


def non_null_count(value: str) -> Summary:
    return Summary(value, "count({})", "coalesce(sum({}), 0)")


def distinct_estimate(value: str) -> Summary:
    """Define a HyperLogLog distinct count with a standard error of 0.8%."""
    return Summary(
        value, "hll_sketch_agg({}, 14)", "hll_sketch_estimate(hll_union_agg({}))"
    )


def tree_aggregate(df: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    """Aggregate a DataFrame into a single row with one column per named summary.

    Per-task sketches are merged in two stages. With a million tasks, a single stage would send
    hundreds of gigabytes to one reducer.
    """
    named_summaries = summaries.items()
    partial_df = (
        df.selectExpr(
            *(f"{summary.value} AS {name}" for name, summary in named_summaries)
        )
        .groupBy(*exprs(f"pmod(spark_partition_id(), {_MERGE_BUCKETS})"))
        .agg(
            *exprs(
                *(
                    f"{summary.build.format(name)} AS {name}"
                    for name, summary in named_summaries
                )
            )
        )
    )
    return partial_df.selectExpr(
        *(
            f"{summary.merge.format(name)} AS {name}"
            for name, summary in named_summaries
        )
    )


def compare_approx_distinct(pairs: Sequence[TablePair]) -> DataFrame:
    """Estimate distinct counts per column and side; flag differences over 10% as ``suspect``."""

    def estimate_counts(table: Table, column_names: list[str]) -> DataFrame:
        summaries = {
            f"c{i}": _distinct_text_estimate(field)
            for i, field in enumerate(table.fields)
        }
        unpivot_expr = explode_records(
            {"column_name": string_literal(name), "estimate": alias}
            for name, alias in zip(column_names, summaries, strict=True)
        )
        return union_tables(
            [table.with_rows(tree_aggregate(table.rows, summaries))],
            lambda _: [unpivot_expr],
        )

    estimates_df = union_all(
        estimate_counts(t, pair.source.columns) for pair in pairs for t in pair.tables
    )
    side_aggs = exprs(*agg_per_side("sum(estimate)", "distinct"))
    comparison_df = estimates_df.groupBy("pair", "column_name").agg(*side_aggs)
    return comparison_df.selectExpr(
        "*",
        """10 * abs(distinct_source - distinct_target) > greatest(distinct_source, distinct_target)
            AS suspect""",
    )


def approx_quantile_compare(
    pairs: Sequence[TablePair], column: str, percentiles: Sequence[int], scale: int = 4
) -> DataFrame:
    """Estimate percentiles of a numeric column on both sides, as ``DECIMAL(18, scale)``.

    The sketch stores scaled integers rather than doubles, so each result is a value in the data.
    """
    ranks = [percentile / 100 for percentile in percentiles]
    result_type = DecimalType(18, scale).simpleString()

    def estimate_quantiles(table: Table) -> DataFrame:
        scaled_value = f"CAST(CAST({table.column(column)} AS {result_type}) * {10**scale} AS BIGINT)"
        unpivot_expr = explode_records(
            {
                "percentile": f"{percentile:d}",
                "value": f"CAST(quantiles[{i}] * 1E-{scale}BD AS {result_type})",
            }
            for i, percentile in enumerate(percentiles)
        )
        return union_tables(
            [table.with_rows(_quantiles(table.rows, scaled_value, ranks))],
            lambda _: [unpivot_expr],
        )

    quantiles_df = union_all(map(estimate_quantiles, flatten_pairs(pairs)))
    return quantiles_df.groupBy("pair", "percentile").agg(
        *exprs(*agg_per_side("max(value)", "amount"))
    )


def approx_chunk_bounds(pair: TablePair) -> DataFrame:
    """Split an integer key into balanced ranges and return each side's exact row count per range.

    A range covers (``lower_key``, ``upper_key``], where a null bound means unbounded.
    Null keys are counted in the last range.
    """
    source = pair.side("source")
    if [isinstance(field.dataType, IntegralType) for field in source.key_fields] != [
        True
    ]:
        raise ValueError("range bounds need a key of one whole-number column")
    (key,) = pair.keys
    num_ranges = min(pair.chunks, source.rows.count())
    bounds = []
    if num_ranges > 1:
        ranks = [i / num_ranges for i in range(1, num_ranges)]
        bounds = (
            _quantiles(source.rows, source.column(key), ranks).first().quantiles or []
        )

    ranges_df = create_local_df(
        source.rows.sparkSession,
        zip(range(1, num_ranges + 1), [None, *bounds], [*bounds, None]),
        "chunk_id bigint, lower_key bigint, upper_key bigint",
    )
    counts_df = (
        union_tables(pair.tables, lambda table: [f"{table.column(key)} AS key"])
        .transform(with_range_number, "key", bounds, "chunk_id")
        .groupBy("chunk_id")
        .agg(*exprs(*agg_per_side("count(1)", "rows")))
    )
    return ranges_df.join(counts_df, "chunk_id", "left").fillna(
        0, ["rows_source", "rows_target"]
    )


def build_row_set_sketches(tables: Sequence[Table]) -> DataFrame:
    """Build a theta sketch ``summary`` (up to ~0.5 MB) of each table's distinct canonical rows."""

    def build_sketch(table: Table) -> Table:
        hash_expr = f"xxhash64({table.row_text})"
        sketch = Summary(
            hash_expr, "theta_sketch_agg({}, 16)", "theta_union_agg({}, 16)"
        )
        return table.with_rows(tree_aggregate(table.rows, {"summary": sketch}))

    return union_tables(map(build_sketch, tables), lambda _: ["summary"])


def approx_diff_size(sketches: DataFrame) -> DataFrame:
    """Estimate union, source-only and target-only row counts from ``build_row_set_sketches``."""
    paired_df = sketches.groupBy("pair").agg(
        *exprs(*agg_per_side("max(summary)", "set"))
    )
    return paired_df.selectExpr(
        "pair",
        "theta_sketch_estimate(theta_union(set_source, set_target, 16)) AS union_rows",
        "theta_sketch_estimate(theta_difference(set_source, set_target)) AS only_source",
        "theta_sketch_estimate(theta_difference(set_target, set_source)) AS only_target",
    )


def _distinct_text_estimate(field: StructField) -> Summary:
    column = quote_identifier(field.name)
    # Hash the strings first, because the sketch ignores empty strings.
    hash_expr = f"xxhash64({value_text(column, field.dataType)})"
    return distinct_estimate(f"if({column} IS NULL, NULL, {hash_expr})")


def _quantiles(df: DataFrame, value: str, ranks: Sequence[float]) -> DataFrame:
    """Return one row with an integer expression's ``quantiles`` array, null if it has no values."""
    rank_literals = ", ".join(f"{rank}D" for rank in ranks)
    # A KLL sketch of this size has a rank error below 0.02%.
    sketch = Summary(
        value, "kll_sketch_agg_bigint({}, 16384)", "kll_merge_agg_bigint({}, 16384)"
    )
    return tree_aggregate(df, {"sketch": sketch}).selectExpr(
        f"""if(kll_sketch_get_n_bigint(sketch) > 0,
            kll_sketch_get_quantile_bigint(sketch, array({rank_literals})), NULL) AS quantiles"""
    )
