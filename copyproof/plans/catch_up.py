"""Apply a source's change feed (CDC) to its copy and maintain its checksums incrementally."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from copyproof.functions.canonical import as_timestamp_ntz
from copyproof.functions.digests import hash_chunk
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import ChangeFeed, Table, find_field
from copyproof.operators import changes as feeds
from copyproof.scratch import scratch_scope
from copyproof.sources.reports import write_table
from copyproof.sources.versioned import VersionedTable


@scratch_scope()
def apply_changes(
    table: DataFrame, changes: DataFrame, feed: ChangeFeed, output_dir: str
) -> DataFrame:
    """Merge the change feed into the table, write the result as ``merged`` and return it.

    Changes that cannot be applied are written to ``quarantine`` with the reason.
    """
    write_table(feeds.invalid_changes(changes, feed), output_dir, "quarantine")
    return write_table(feeds.merge_changes(table, changes, feed), output_dir, "merged")


def weekly_batches(changes: DataFrame, feed: ChangeFeed) -> Iterator[DataFrame]:
    """Yield one batch of changes per calendar week of arrival, oldest first."""
    arrival_ts = as_timestamp_ntz(
        quote_identifier(feed.arrived_at), find_field(changes, feed.arrived_at).dataType
    )
    arrival_date = f"CAST({arrival_ts} AS DATE)"
    week_starts_df = changes.selectExpr(
        f"date_sub({arrival_date}, weekday({arrival_date}))"
    ).distinct()
    for (week_start,) in sorted(week_starts_df.collect()):
        # A simple range predicate lets the scan skip files from other weeks.
        start_ts = f"TIMESTAMP_NTZ '{week_start}'"
        yield changes.filter(
            f"{arrival_ts} >= {start_ts} AND {arrival_ts} < {start_ts} + INTERVAL 7 DAYS"
        )


class ChecksumLedger:
    """Checksums of a table's key-hash chunks, updated incrementally from batches of changes.

    The ledger stores each key's checksum contribution and last applied change position. A change
    subtracts the old contribution and adds the new one, so the full table is hashed only once, at
    initialization.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, table: Table, feed: ChangeFeed
    ) -> None:
        self._table = table
        self._feed = feed
        self._keys = VersionedTable(
            spark, f"{state_dir}/keys", _aggregate_by_key, key="row_key"
        )
        self._chunks = VersionedTable(spark, f"{state_dir}/checksums")
        entries = table.rows.selectExpr(
            f"{table.row_key} AS row_key",
            "CAST(NULL AS BIGINT) AS position",
            "1L AS key_rows",
            f"{table.row_hash} AS key_sum",
        )
        self._keys.add(_aggregate_by_key(entries), 0)
        self._publish()

    @property
    def checksums(self) -> DataFrame:
        """The ``chunk_sum`` and ``rows_in_chunk`` of every non-empty chunk."""
        return self._chunks.read()

    def take_in(self, changes: DataFrame) -> None:
        """Apply a batch, ignoring changes at or before their key's last applied position."""
        feed = self._feed
        valid_df = feeds.in_types_of(
            feeds.valid_changes(changes, feed), self._table.rows
        )
        is_delete = feeds.is_delete(feed)
        incoming_df = valid_df.selectExpr(
            f"{self._table.row_key} AS row_key",
            f"{quote_identifier(feed.position)} AS new_position",
            f"if({is_delete}, 0L, 1L) AS new_rows",
            f"if({is_delete}, 0L, {self._table.row_hash}) AS new_sum",
        )
        deltas_df = (
            self._keys.read_near(incoming_df)
            .join(incoming_df.select("row_key").distinct(), "row_key", "left_semi")
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("row_key")
            .agg(
                *exprs(
                    "max(new_position) AS position",
                    "max_by(new_rows, new_position) - coalesce(sum(key_rows), 0) AS key_rows",
                    "max_by(new_sum, new_position) - coalesce(sum(key_sum), 0) AS key_sum",
                    "max(position) AS applied",
                )
            )
        )
        unapplied_df = deltas_df.filter("applied IS NULL OR applied < position").drop(
            "applied"
        )
        self._keys.add(unapplied_df, self._keys.version + 1)
        self._publish()

    def _publish(self) -> None:
        """Merge the ledger's latest batch into the chunk checksums. This is idempotent."""
        totals_df = self._keys.read_last_batch().selectExpr(
            f"{hash_chunk('row_key')} AS chunk_id", "key_sum", "key_rows"
        )
        if self._chunks.exists:
            totals_df = totals_df.union(self._chunks.read())
        chunks_df = totals_df.groupBy("chunk_id").agg(
            *exprs("sum(key_sum) AS chunk_sum", "sum(key_rows) AS rows_in_chunk")
        )
        self._chunks.replace(chunks_df.filter("rows_in_chunk > 0"), self._keys.version)


def _aggregate_by_key(entries: DataFrame) -> DataFrame:
    return entries.groupBy("row_key").agg(
        *exprs(
            "max(position) AS position",
            "sum(key_rows) AS key_rows",
            "sum(key_sum) AS key_sum",
        )
    )
