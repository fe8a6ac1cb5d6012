"""Detect changes missing from a feed using gaps in each row's version numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.functions.sql import quote_identifier
from copyproof.model import ChangeFeed
from copyproof.operators.changes import valid_changes
from copyproof.streaming.job import StreamJob, drain

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS
_BLOCK_GROUP_BITS = 10


class VersionGapTracker(StreamJob):
    """Tracks which versions of each key have arrived. A late change closes or splits a gap.

    The state is one 64-bit mask per key and block of versions, so it needs no Python UDFs and a
    key with millions of versions is distributed across all tasks.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str, feed: ChangeFeed) -> None:
        super().__init__(spark, state_dir)
        self._feed = feed
        self._masks = self.table("versions", _aggregate_by_block)

    def prepare(self, stream: DataFrame) -> DataFrame:
        version_col = quote_identifier(self._feed.version)
        bitmasks = valid_changes(stream, self._feed).selectExpr(
            f"{quote_identifier(self._feed.key)} AS key",
            f"shiftright({version_col}, {_BLOCK_BITS}) AS block",
            f"shiftleft(1L, CAST(pmod({version_col}, {_BLOCK_SIZE}) AS INT)) AS mask",
        )
        return _aggregate_by_block(bitmasks)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._masks.add(batch_df, batch_id):
            drain(batch_df)

    def holes(self) -> DataFrame:
        """Return the key, ``first_missing`` and ``last_missing`` of each gap between versions."""
        set_bits = (
            f"filter(sequence(0, {_BLOCK_SIZE - 1}), bit -> getbit(mask, bit) = 1)"
        )
        versions = self._masks.read().selectExpr(
            "key",
            f"explode(transform({set_bits}, bit -> block * {_BLOCK_SIZE} + bit)) AS version",
        )
        # Find adjacent versions within each version range first. Only the first and last version
        # of each range then go into the per-key window, which limits skew from hot keys.
        range_spec = f"PARTITION BY key, shiftright(version, {_BLOCK_GROUP_BITS}) ORDER BY version"
        neighbours = versions.selectExpr(
            "*",
            f"lag(version) OVER ({range_spec}) AS below",
            f"lead(version) OVER ({range_spec}) AS above",
        ).filter("(version = below + 1 AND above IS NOT NULL) IS NOT TRUE")
        salt = "if(below IS NULL OR above IS NULL, NULL, version)"
        previous = f"coalesce(below, lag(version) OVER (PARTITION BY key, {salt} ORDER BY version))"
        return (
            neighbours.selectExpr("*", f"{previous} AS previous")
            .filter("previous + 1 < version")
            .selectExpr(
                f"key AS {quote_identifier(self._feed.key)}",
                "previous + 1 AS first_missing",
                "version - 1 AS last_missing",
            )
        )


def _aggregate_by_block(bitmasks: DataFrame) -> DataFrame:
    return bitmasks.groupBy("key", "block").agg(F.expr("bit_or(mask) AS mask"))
