"""Alerts for change events that reference a parent row missing from the target."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import ChangeFeed, ForeignKey
from copyproof.operators.changes import has_image
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved
from copyproof.streaming.job import StreamJob


class OrphanMonitor(StreamJob):
    """Appends each orphaned insert or update to the ``alerts`` table exactly once.

    Parent keys are read once, when the job is created. A row with a null in its foreign key is
    always an orphan. Alerts are deduplicated against a compacted table of previously alerted
    positions, from which each batch reads only the ranges covering its own positions.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        feed: ChangeFeed,
        fk: ForeignKey,
        parent: DataFrame,
    ) -> None:
        super().__init__(spark, state_dir)
        self._feed = feed
        self._columns = fk.child_columns
        self._alerts = self.table("alerts")
        self._alerted = self.table(
            "alerted", lambda df: df, key=quote_identifier(feed.position)
        )
        keys_df = parent.selectExpr(*map(quote_identifier, fk.parent_columns)).toDF(
            *fk.child_columns
        )
        self._parents = Saved(keys_df.distinct())

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = [
            self._feed.position,
            self._feed.key,
            self._feed.committed_at,
            *self._columns,
        ]
        return stream.filter(has_image(self._feed)).selectExpr(
            *map(quote_identifier, dict.fromkeys(columns))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parents = self._parents
        position = self._feed.position
        orphans_df = lookup(
            batch_df,
            parents.rows,
            self._columns,
            "left_anti",
            fits_broadcast=parents.fits_broadcast,
        ).dropDuplicates([position])
        if self._alerted.exists:
            orphans_df = orphans_df.join(
                self._alerted.read_near(batch_df), position, "left_anti"
            )
        self._alerts.add(
            orphans_df.selectExpr(*map(quote_identifier, batch_df.columns)), batch_id
        )
        self._alerted.add(
            self._alerts.read_last_batch().select(quote_identifier(position)), batch_id
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read()

    def summary(self) -> DataFrame:
        """Return the change count and the first and last commit times for each missing parent."""
        committed_at = quote_identifier(self._feed.committed_at)
        aggregates = exprs(
            "count(1) AS changes",
            f"min({committed_at}) AS first_committed_at",
            f"max({committed_at}) AS last_committed_at",
        )
        return (
            self.alerts()
            .groupBy(*map(quote_identifier, self._columns))
            .agg(*aggregates)
        )
