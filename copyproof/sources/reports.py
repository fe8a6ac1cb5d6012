"""Job outputs: human-readable CSV reports and Parquet tables for downstream jobs.

Each result overwrites the previous one with the same name, even when empty, so stale findings are
never mistaken for new ones. The previous result moves to ``_earlier`` only after the write succeeds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from copyproof.frames import run_in_parallel
from copyproof.sources.filesystem import staged_overwrite
from copyproof.sources.formats import read_files, write_files


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Write the report ``name`` as a directory of CSV files, each with a header."""
    with staged_overwrite(df.sparkSession, output_dir, name) as temp_path:
        write_files(df, temp_path, "csv")


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write multiple reports in parallel."""
    run_in_parallel(
        spark, lambda name: write_report(reports[name], output_dir, name), reports
    )


def read_report(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    return read_files(spark, f"{output_dir}/{name}", "csv", schema)


def write_table(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Write the Parquet table ``name`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with staged_overwrite(spark, output_dir, name) as temp_path:
        df.write.parquet(temp_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
