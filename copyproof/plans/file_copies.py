"""Export a table to other storage formats and verify that each export round-trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from copyproof.frames import create_local_df, union_all
from copyproof.functions.sql import string_literal, quote_identifier
from copyproof.model import Table
from copyproof.sources.filesystem import Location, staged_overwrite, result_path
from copyproof.sources.formats import CORRUPT_RECORD_COLUMN, read_files, write_files
from copyproof.sources.reports import write_report

_ORIGINAL = "original"
_VERDICT_SCHEMA = "storage string, row_count bigint, checksum bigint, unreadable_records bigint, verdict string"


def export_files(df: DataFrame, output_dir: str, storage_format: str) -> DataFrame:
    """Write to a directory named after the format, then read the records back and return them."""
    with staged_overwrite(df.sparkSession, output_dir, storage_format) as staging_dir:
        write_files(df, staging_dir, storage_format)
    path = result_path(output_dir, storage_format)
    return read_files(df.sparkSession, path, storage_format, df.schema, strict=False)


def export_table(
    df: DataFrame, output_dir: str, name: str, partition_expr: str
) -> DataFrame:
    """Create a new catalog table, partitioned by an aliased expression, and return it."""
    spark = df.sparkSession
    path = result_path(output_dir, name)
    if spark.catalog.tableExists(name):
        raise ValueError(f"the table {name} exists already")
    Location(spark, path).set_aside()
    partitioned_df = df.selectExpr("*", partition_expr)
    partitioned_df.write.saveAsTable(
        name,
        format="parquet",
        partitionBy=partitioned_df.columns[-1],
        path=path,
    )
    return spark.table(name)


def verify_copies(
    original: DataFrame, copies: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Compare each copy's row count and checksum with the original, using the original's columns.

    A copy with corrupt records is marked DIFF, and those are written to ``unreadable_records``.
    """

    def compute_metrics(storage_format: str, df: DataFrame) -> DataFrame:
        table = Table(
            storage_format,
            "target",
            df.selectExpr(*map(quote_identifier, original.columns)),
        )
        return df.selectExpr(
            string_literal(storage_format),
            "count(1)",
            f"coalesce(sum({table.row_hash}), 0)",
            (
                f"count({CORRUPT_RECORD_COLUMN})"
                if CORRUPT_RECORD_COLUMN in df.columns
                else "0L"
            ),
        )

    metrics_df = union_all(
        compute_metrics(*copy) for copy in {**copies, _ORIGINAL: original}.items()
    )
    metrics = {
        storage_format: tuple(values)
        for storage_format, *values in metrics_df.collect()
    }

    spark = original.sparkSession
    corrupt_dfs = [
        create_local_df(
            spark, [], "storage string, record string, readable_part string"
        )
    ]
    for storage_format, df in copies.items():
        if metrics[storage_format][-1]:
            # Select every column, because readers don't detect parse errors in pruned columns.
            corrupt_df = df.filter(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL")
            json_expr = f"to_json(struct(* EXCEPT ({CORRUPT_RECORD_COLUMN})))"
            corrupt_dfs.append(
                corrupt_df.selectExpr(
                    string_literal(storage_format), CORRUPT_RECORD_COLUMN, json_expr
                )
            )
    write_report(union_all(corrupt_dfs), output_dir, "unreadable_records")

    verdicts = [
        (
            storage_format,
            *metrics[storage_format],
            "MATCH" if metrics[storage_format] == metrics[_ORIGINAL] else "DIFF",
        )
        for storage_format in copies
    ]
    return create_local_df(spark, verdicts, _VERDICT_SCHEMA)
