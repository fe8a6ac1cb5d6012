"""Maintain a replica table from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.functions.digests import row_hash
from copyproof.functions.sql import quote_identifier
from copyproof.model import ChangeFeed
from copyproof.operators.changes import (
    image_text,
    invalid_changes,
    is_delete,
    latest_changes,
)
from copyproof.streaming.job import StreamJob


class Replica(StreamJob):
    """Upserts a stream of changes into a stored table, and quarantines the invalid ones.

    The table keeps the latest change per key, including deletes as tombstones, so an out-of-order
    change cannot overwrite a newer one or restore a deleted row.
    """

    def __init__(self, spark: SparkSession, state_dir: str, feed: ChangeFeed) -> None:
        super().__init__(spark, state_dir)
        self._feed = feed
        self._latest = self.table("replica", lambda df: latest_changes(df, feed))
        self._quarantine = self.table("quarantine")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quarantine.add(invalid_changes(batch_df, self._feed), batch_id)
        self._latest.add(latest_changes(batch_df, self._feed), batch_id)

    def rows(self) -> DataFrame:
        """Return the replica's current rows, excluding tombstones."""
        active_df = self._latest.read().filter(f"NOT {is_delete(self._feed)}")
        return active_df.selectExpr(*map(quote_identifier, self._feed.columns))

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def compare_with(self, source_df: DataFrame) -> DataFrame:
        """Return the latest change per key and whether it is ``in_sync`` with the source table."""
        feed, latest_df = self._feed, self._latest.read()
        replica_df = latest_df.selectExpr(
            quote_identifier(feed.key),
            quote_identifier(feed.position),
            f"{is_delete(feed)} AS deleted",
            f"if({is_delete(feed)}, NULL, {row_hash(image_text(latest_df, feed))}) AS row_hash",
        )
        expected_df = source_df.selectExpr(
            quote_identifier(feed.key),
            f"{row_hash(image_text(source_df, feed))} AS source_hash",
        )
        return replica_df.join(expected_df, feed.key, "left").selectExpr(
            "* EXCEPT (source_hash)", "row_hash <=> source_hash AS in_sync"
        )
