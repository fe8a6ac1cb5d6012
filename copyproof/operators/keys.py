"""Validation of the keys that comparisons rely on."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from copyproof.frames import create_local_df
from copyproof.functions.canonical import as_timestamp_ntz
from copyproof.functions.digests import FINGERPRINT, fingerprint
from copyproof.functions.sql import any_null, exprs
from copyproof.model import Table, union_tables
from copyproof.operators.key_buckets import with_key_buckets


def duplicate_keys(tables: Sequence[Table]) -> DataFrame:
    """Find the null or duplicate keys that would violate a primary key constraint.

    ``kind`` is null_key, repeated (all rows for the key are identical) or conflicting.
    """

    def build_select_exprs(table: Table) -> list[str]:
        return [
            f"{table.row_key} AS row_key",
            f"{any_null(field.name for field in table.key_fields)} AS has_null",
            f"{table.row_text} AS row_text",
        ]

    key_counts_df = (
        union_tables(tables, build_select_exprs)
        .selectExpr("* EXCEPT (row_text)", *fingerprint("row_text"))
        .groupBy("pair", "side", "row_key", "has_null")
        .agg(
            *exprs(
                "count(1) AS row_count",
                f"count(DISTINCT {', '.join(FINGERPRINT)}) AS variants",
            )
        )
    )
    return key_counts_df.filter("row_count > 1 OR has_null").selectExpr(
        "* EXCEPT (has_null)",
        """CASE WHEN has_null THEN 'null_key' WHEN variants = 1 THEN 'repeated'
            ELSE 'conflicting' END AS kind""",
    )


def key_suitability(
    tables: Sequence[Table], time_columns: Mapping[str, str]
) -> DataFrame:
    """Check whether each table's key is unique and increases with its pair's time column.

    Each key uses the earliest timestamp among its rows. ``descents`` counts the keys whose
    timestamp is earlier than the previous key's.
    """

    def build_select_exprs(table: Table) -> list[str]:
        time_column = time_columns[table.pair]
        return [
            f"if({any_null(f.name for f in table.key_fields)}, NULL, {table.sort_key}) AS sort_key",
            f"{as_timestamp_ntz(table.column(time_column), table.field(time_column).dataType)} AS moment",
        ]

    key_stats_df = (
        union_tables(tables, build_select_exprs)
        .groupBy("pair", "side", "sort_key")
        .agg(
            *exprs(
                "count(1) AS size", "if(sort_key IS NULL, NULL, min(moment)) AS moment"
            )
        )
        .transform(with_key_buckets, tables)
    )
    bucket_stats_df = (
        key_stats_df.selectExpr(
            "*",
            f"{_previous_non_null('moment', 'bucket, pair, side', 'sort_key')} AS before",
        )
        .groupBy("bucket", "pair", "side")
        .agg(
            *exprs(
                "sum(size) AS size",
                "sum(if(sort_key IS NULL, size, 0)) AS null_keys",
                "count(sort_key) AS distinct_keys",
                "count_if(moment < before) AS descents",
                "min(if(before IS NULL, moment, NULL)) AS opening",
                "max_by(moment, if(moment IS NULL, NULL, sort_key)) AS closing",
            )
        )
        .selectExpr(
            "*", f"{_previous_non_null('closing', 'pair, side', 'bucket')} AS before"
        )
    )
    zero_counts_df = create_local_df(
        key_stats_df.sparkSession,
        [(table.pair, table.side, 0, 0, 0, 0) for table in tables],
        "pair string, side string, size long, null_keys long, distinct_keys long, descents long",
    )
    total_aggs = exprs(
        "sum(size) AS row_count",
        "sum(null_keys) AS null_keys",
        "sum(distinct_keys) AS distinct_keys",
        "sum(descents) + count_if(opening < before) AS descents",
    )
    return (
        bucket_stats_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("pair", "side")
        .agg(*total_aggs)
        .selectExpr(
            "*",
            "distinct_keys = row_count AS is_unique",
            "descents = 0 AS is_monotonic",
        )
    )


def _previous_non_null(column: str, partition_by: str, order_by: str) -> str:
    """Build a window expression for the last non-null value before the current row."""
    return f"""last({column}, true) OVER (
        PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
