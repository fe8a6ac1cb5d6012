"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from copyproof.scratch import Saved
from copyproof.sources.filesystem import Location

DOC_ID_EXPR = "CAST(doc_id AS BIGINT)"
TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"

_lock = Lock()
_active_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if a few small files would leave cores idle."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if Location(spark, path).size() < cores * 2**23 and len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for Python tasks, replacing null text with an empty string."""
    make_importable(docs.sparkSession)
    return docs.selectExpr(f"{DOC_ID_EXPR} AS doc_id", f"{TEXT_EXPR} AS text")


def make_importable(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters need ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame, *metrics: str) -> Saved:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files."""
    cleanup_conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with override_session_conf(df.sparkSession, cleanup_conf, "true"):
        return Saved(df, *metrics, compression="zstd")


@contextmanager
def override_session_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config for one write, when Spark has no equivalent writer option.

    If writes overlap across threads, the last one to finish restores the original value.
    """
    key = spark, name
    with _lock:
        original_value, ref_count = _active_overrides.get(key) or (
            spark.conf.get(name),
            0,
        )
        _active_overrides[key] = original_value, ref_count + 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            if ref_count := _active_overrides.pop(key)[1] - 1:
                _active_overrides[key] = original_value, ref_count
            else:
                spark.conf.set(name, original_value)
