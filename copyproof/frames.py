"""Small helpers for building DataFrames and submitting Spark jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position. They must have the same columns in the same order."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-heavy work on a small input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small Spark jobs run concurrently.

    Results are returned in input order. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
