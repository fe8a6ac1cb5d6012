"""Streaming jobs over the invoice change feed and the tables being loaded.

Each call processes new files in ``landing_dir`` (``data_dir`` by default) and returns the
cumulative result. Calling a job again with the same ``state_dir`` resumes from its saved state.
"""

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.billing.tables import INVOICE_FEED
from copyproof.model import Table
from copyproof.scratch import new_scratch_path
from copyproof.streaming.confirmation import ConfirmationTracker
from copyproof.streaming.load_progress import LoadProgressMonitor
from copyproof.streaming.orphan_watch import OrphanMonitor
from copyproof.streaming.replica import Replica
from copyproof.streaming.replication_lag import ReplicationLagMonitor
from copyproof.streaming.version_gaps import VersionGapTracker

_INVOICE_SCHEMA_TEMPLATE = (
    "invoice_id bigint, account_id bigint, status string, currency string, amount {money}, "
    "fx_rate double, issued_at timestamp_ntz, due_on date, memo string, row_version int, "
    "updated_at timestamp_ntz"
)
SCHEMAS = {
    "invoice_changes": (
        "change_id bigint, op string, committed_at timestamp_ntz, arrived_at timestamp_ntz, "
        + _INVOICE_SCHEMA_TEMPLATE.format(money="decimal(14,2)")
    ),
    "tgt_invoices": _INVOICE_SCHEMA_TEMPLATE.format(money="decimal(18,4)"),
    "tgt_charges": (
        "invoice_id bigint, line_no bigint, account_id bigint, tariff_code string, "
        "quantity bigint, amount decimal(18,4), tax_rate double, service_on date"
    ),
}


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Apply the change feed to a replica and report whether each invoice matches the source."""
    replica = Replica(
        spark, state_dir or new_scratch_path(spark, "replica"), INVOICE_FEED
    )
    replica.catch_up(_stream(spark, landing_dir or data_dir, "invoice_changes"))
    return replica.compare_with(tables.read(spark, data_dir, "src_invoices"))


def stream_load_checksums(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Monitor the bulk load of charges and report which chunks are complete and correct."""
    charges_df = tables.read(spark, data_dir, "src_charges")
    source = Table("charges", "source", charges_df, tables.KEYS["charges"])
    monitor = LoadProgressMonitor(
        spark, state_dir or new_scratch_path(spark, "load"), source
    )
    monitor.catch_up(_stream(spark, landing_dir or data_dir, "tgt_charges"))
    return monitor.chunks()


def stream_confirm_changes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return invoices whose latest change has not yet appeared in the target stream."""
    tracker = ConfirmationTracker(
        spark, state_dir or new_scratch_path(spark, "confirmations"), INVOICE_FEED
    )
    names = ("invoice_changes", "tgt_invoices")
    tracker.catch_up(*(_stream(spark, landing_dir or data_dir, name) for name in names))
    return tracker.open_items()


def stream_detect_orphans(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Find accounts that are referenced by changed invoices but missing from the target."""
    (fk,) = (fk for fk in tables.FOREIGN_KEYS if fk.child == "invoices")
    accounts_df = tables.read(spark, data_dir, "tgt_accounts")
    state_dir = state_dir or new_scratch_path(spark, "orphans")
    monitor = OrphanMonitor(spark, state_dir, INVOICE_FEED, fk, accounts_df)
    monitor.catch_up(_stream(spark, landing_dir or data_dir, "invoice_changes"))
    return monitor.summary()


def stream_replication_lag(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Report the change feed's replication lag by hour."""
    monitor = ReplicationLagMonitor(
        spark, state_dir or new_scratch_path(spark, "lag"), INVOICE_FEED
    )
    monitor.catch_up(_stream(spark, landing_dir or data_dir, "invoice_changes"))
    return monitor.hours()


def stream_version_gaps(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return the current version gaps for each invoice in the change feed."""
    tracker = VersionGapTracker(
        spark, state_dir or new_scratch_path(spark, "gaps"), INVOICE_FEED
    )
    tracker.catch_up(_stream(spark, landing_dir or data_dir, "invoice_changes"))
    return tracker.holes()


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_stream(spark, folder, name, SCHEMAS[name])
