"""A versioned merge-on-read Parquet table with idempotent batch writes.

Each batch is written to a new directory and is committed once Spark writes its ``_SUCCESS`` marker.
Committed batch IDs are skipped and incomplete directories are ignored, so a job can safely restart
after a failure at any point. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from copyproof.sources.filesystem import Location

COMPACT_AFTER = 32
_LOOKUP_RANGES = 32


class _Version(NamedTuple):
    number: int
    is_full: bool
    path: str


class VersionedTable:
    """A table read by applying ``merge`` to the latest full snapshot and all subsequent batches.

    ``merge`` must combine rows with the same key, preserve the columns, and give the same result
    when applied incrementally. Write cost therefore scales with the batch, not the table.
    Every ``compact_after`` batches the table is compacted into a new snapshot; older directories
    are no longer read and can be left to a retention policy. If ``key`` is set, each version is
    range-partitioned and sorted by that column, which enables data skipping in ``read_near``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int | None = None,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._merge = merge
        self._compact_after = compact_after or COMPACT_AFTER
        self._key = key
        self._schema: StructType | None = None
        self._versions: list[_Version] = []
        self.refresh()

    def refresh(self) -> None:
        """Reload the committed versions, including any written by another instance."""
        self._versions = []
        for marker in Location(self._spark, self._path).glob("*-*-*/_SUCCESS"):
            version_dir = marker.removesuffix("/_SUCCESS")
            number, kind, _ = version_dir.rpartition("/")[2].split("-")
            self._versions.append(_Version(int(number), kind == "full", version_dir))

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there is none."""
        return self._versions[-1].number if self._versions else -1

    @property
    def exists(self) -> bool:
        return bool(self._versions)

    def add(self, rows: DataFrame, version: int) -> bool:
        """Add a batch to the table. Return False if this version or a later one is committed."""
        if version <= self.version:
            return False
        if self._merge and len(self._live_versions()) >= self._compact_after:
            self._write(self.read(), self.version, "full")
        self._write(rows, version, "batch")
        return True

    def replace(self, rows: DataFrame, version: int) -> bool:
        """Overwrite the table. Return False if this version or a later one is committed."""
        if version <= self.version:
            return False
        self._write(rows, version, "full")
        return True

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        df = self.read_unmerged()
        return self._merge(df) if self._merge else df

    def read_unmerged(self) -> DataFrame:
        """Return the unmerged rows, for callers that do their own filtering or aggregation."""
        return self._load(self._live_versions())

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the unmerged rows that match the non-null keys in ``rows``.

        The keys are reduced to a few range predicates so the scan can skip all other row groups.
        """
        key = F.col(self._key)
        ranges_df = (
            rows.select(key)
            .repartitionByRange(_LOOKUP_RANGES, key)
            .withColumn("_part", F.spark_partition_id())
            .groupBy("_part")
            .agg(F.min(key), F.max(key))
        )
        predicates = (
            key.between(low, high)
            for _, low, high in ranges_df.collect()
            if low is not None
        )
        return self.read_unmerged().filter(reduce(or_, predicates, F.lit(False)))

    def read_last_batch(self) -> DataFrame:
        """Return the most recently added batch."""
        return self._load(
            [version for version in self._versions if not version.is_full][-1:]
        )

    def _live_versions(self) -> list[_Version]:
        snapshot_indices = (
            i for i, version in enumerate(self._versions) if version.is_full
        )
        return self._versions[max(snapshot_indices, default=0) :]

    def _load(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self._path} yet")
        paths = [version.path for version in versions]
        df = self._spark.read.load(paths, "parquet", self._schema)
        self._schema = df.schema
        return df

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        version_dir = f"{self._path}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        if self._key:
            rows = rows.repartitionByRange(self._key).sortWithinPartitions(self._key)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        try:
            writer.parquet(version_dir)
        except BaseException:
            # An interrupted write may still have committed.
            self.refresh()
            raise
        self._versions.append(_Version(version, kind == "full", version_dir))
        self._schema = rows.schema
