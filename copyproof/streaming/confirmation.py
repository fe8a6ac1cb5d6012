"""Reconcile source change events with the rows that land in the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.functions.digests import FINGERPRINT, fingerprint
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import ChangeFeed
from copyproof.operators.changes import image_text, is_delete, valid_changes
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved
from copyproof.streaming.job import StreamJob


class ConfirmationTracker(StreamJob):
    """Tracks unconfirmed changes by comparing a change stream with a stream of landed rows.

    Either stream may lag by any amount, which a stream-stream join could only handle by pairing
    every change for a key with every landed row for it. Instead, both are aggregated into an
    evidence table with one row per key and content fingerprint, and each micro-batch re-evaluates
    only the keys it contains.
    """

    def __init__(self, spark: SparkSession, state_dir: str, feed: ChangeFeed) -> None:
        super().__init__(spark, state_dir)
        self._feed = feed
        self._evidence = self.table("evidence", _aggregate_by_fingerprint, key="key")
        self._items = self.table("items", _latest_per_key)

    def prepare(self, changes_df: DataFrame, landed_df: DataFrame) -> DataFrame:
        feed = self._feed

        def to_evidence(
            df: DataFrame, position: str, deleted: str, has_landed: str
        ) -> DataFrame:
            return df.selectExpr(
                f"{quote_identifier(feed.key)} AS key",
                f"{image_text(df, feed)} AS content",
                f"{quote_identifier(feed.version)} AS version",
                f"{position} AS position",
                f"{deleted} AS deleted",
                f"{has_landed} AS landed",
            )

        valid_df = valid_changes(changes_df, feed)
        source_df = to_evidence(
            valid_df, quote_identifier(feed.position), is_delete(feed), "false"
        )
        union_df = source_df.union(
            to_evidence(landed_df, "NULL", "NULL", "true")
        ).filter("key IS NOT NULL")
        return union_df.selectExpr("* EXCEPT (content)", *fingerprint("content"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._evidence.add(_aggregate_by_fingerprint(batch_df), batch_id)
        batch_keys = Saved(self._evidence.read_last_batch().select("key").distinct())
        evidence_df = lookup(
            self._evidence.read_near(batch_keys.rows),
            batch_keys.rows,
            ["key"],
            "left_semi",
            fits_broadcast=batch_keys.fits_broadcast,
        )
        state_expr = """CASE
            WHEN max_by(deleted, position) THEN if(bool_or(landed), 'not_deleted', 'confirmed')
            WHEN max_by(landed, position) THEN 'confirmed'
            WHEN NOT bool_or(landed) THEN 'absent'
            WHEN count_if(landed AND version IS NULL) = 0
                AND max(if(landed, version, NULL)) < max_by(version, position) THEN 'behind'
            ELSE 'different' END AS state"""
        items_df = (
            _aggregate_by_fingerprint(evidence_df)
            .groupBy("key")
            .agg(
                *exprs(
                    "max(position) AS position", state_expr, f"{batch_id:d}L AS batch"
                )
            )
        )
        self._items.add(items_df.filter("position IS NOT NULL"), batch_id)
        batch_keys.discard()

    def open_items(self) -> DataFrame:
        """Return keys whose latest change is unconfirmed: absent, behind, different or not_deleted."""
        key = quote_identifier(self._feed.key)
        position = quote_identifier(self._feed.position)
        return self._items.read().selectExpr(
            f"key AS {key}", f"position AS {position}", "state"
        )


def _aggregate_by_fingerprint(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy("key", *FINGERPRINT).agg(
        *exprs(
            "max(version) AS version",
            "max(position) AS position",
            "max_by(deleted, position) AS deleted",
            "bool_or(landed) AS landed",
        )
    )


def _latest_per_key(items: DataFrame) -> DataFrame:
    """Return the latest state for each key, dropping keys whose latest state is confirmed."""
    latest_df = items.groupBy("key").agg(F.expr("max_by(struct(*), batch) AS latest"))
    return latest_df.select("latest.*").filter("state != 'confirmed'")
