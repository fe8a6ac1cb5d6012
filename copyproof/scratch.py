"""Intermediate tables materialized in the cluster's shared scratch directory.

Results that are reused or feed a loop are written as Parquet under ``spark.checkpoint.dir``.
This protects them from executor loss, truncates their lineage, and makes their size known
before a join strategy is chosen.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from copyproof.functions.sql import exprs
from copyproof.sources.filesystem import Location

MAX_BROADCAST_ROWS = 2_000_000

_to_discard: ContextVar[list["Saved"]] = ContextVar("to_discard")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="copyproof-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/copyproof-{app_id}/{prefix}-{uuid.uuid4().hex}"


def write_with_metrics(
    rows: DataFrame, path: str, *metrics: str, compression: str | None = None
) -> dict[str, Any]:
    """Write Parquet to a new path and return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    rows.observe(observation, *exprs(*metrics)).write.parquet(
        path, compression=compression
    )
    return observation.get


class Saved:
    """A DataFrame materialized in a new scratch directory.

    ``rows`` reads it back, ``count`` is its row count and ``measures`` holds the observed metrics.
    """

    def __init__(
        self, rows: DataFrame, *metrics: str, compression: str | None = None
    ) -> None:
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "scratch")
        _to_discard.get([]).append(self)
        self.measures = write_with_metrics(
            rows,
            self._folder,
            "count(1) AS saved_rows",
            *metrics,
            compression=compression,
        )
        self.count: int = self.measures["saved_rows"]
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the row count and on-disk size are within the broadcast limits."""
        max_bytes = _parse_byte_size(
            self._spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        )
        within_row_limit = self.count <= MAX_BROADCAST_ROWS
        return (
            within_row_limit and Location(self._spark, self._folder).size() <= max_bytes
        )

    def discard(self) -> None:
        """Delete this table's scratch directory. ``rows`` is unusable afterwards."""
        Location(self._spark, self._folder).delete()


@contextmanager
def scratch_scope() -> Iterator[list[Saved]]:
    """Delete the block's scratch tables on exit, even on failure. Also works as a decorator.

    Intended for jobs that store their results elsewhere. To keep a table, remove it from the
    yielded list.
    """
    token = _to_discard.set(saved_tables := [])
    try:
        yield saved_tables
    finally:
        _to_discard.reset(token)
        for table in saved_tables:
            table.discard()


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``10MB``, ``10485760b`` or ``-1`` to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
