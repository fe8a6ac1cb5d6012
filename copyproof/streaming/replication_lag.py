"""Replication lag metrics for a change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from copyproof.functions.canonical import as_timestamp_ntz
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import ChangeFeed, find_field
from copyproof.streaming.job import StreamJob, drain


class ReplicationLagMonitor(StreamJob):
    """Tracks lag statistics per commit hour, deduplicating changes however late they arrive."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        feed: ChangeFeed,
        late_after: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, state_dir)
        self._feed = feed
        self._late_us = late_after // timedelta(microseconds=1)
        self._hours = self.table("hours", _aggregate_by_hour)

    def prepare(self, stream: DataFrame) -> DataFrame:
        committed_at, arrived_at = (
            as_timestamp_ntz(quote_identifier(name), find_field(stream, name).dataType)
            for name in (self._feed.committed_at, self._feed.arrived_at)
        )
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream,
        # current_timestamp() identifies the micro-batch, so a change seen in only one batch is new.
        deliveries = stream.selectExpr("*", "current_timestamp() AS _batch")
        changes = deliveries.groupBy(quote_identifier(self._feed.position)).agg(
            *exprs(
                f"min({committed_at}) AS committed",
                f"min({arrived_at}) AS arrived",
                "min(_batch) = max(_batch) AS is_new",
            )
        )
        return changes.filter("is_new")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        lag_seconds = (
            "CAST(CAST(arrived - committed AS INTERVAL SECOND) AS DECIMAL(20, 6))"
        )
        lag_us = f"CAST({lag_seconds} * 1000000 AS BIGINT)"
        changes = batch_df.selectExpr(
            """CAST(CAST(committed AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(committed))
                AS hour_start""",
            "1 AS changes",
            f"if({lag_us} > {self._late_us}, 1, 0) AS late_changes",
            f"{lag_us} AS max_lag_us",
            f"CAST({lag_us} AS DECIMAL(38, 0)) AS total_lag_us",
        )
        if not self._hours.add(_aggregate_by_hour(changes), batch_id):
            drain(batch_df)

    def hours(self) -> DataFrame:
        """Return total and late change counts and max and mean lag (us) per ``hour_start``."""
        return self._hours.read().selectExpr(
            "* EXCEPT (total_lag_us)",
            "CAST(total_lag_us AS DOUBLE) / changes AS mean_lag_us",
        )


def _aggregate_by_hour(lag_stats: DataFrame) -> DataFrame:
    return lag_stats.groupBy("hour_start").agg(
        *exprs(
            "sum(changes) AS changes",
            "sum(late_changes) AS late_changes",
            "max(max_lag_us) AS max_lag_us",
            "sum(total_lag_us) AS total_lag_us",
        )
    )
