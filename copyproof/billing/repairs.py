"""Jobs that resynchronize a stored copy of the billing tables with the source."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.billing.chunks import KEY_RANGES
from copyproof.billing.tables import INVOICE_FEED
from copyproof.model import Table
from copyproof.operators import changes
from copyproof.operators.rows import row_diff
from copyproof.plans import catch_up, repair
from copyproof.plans.findings import FindingsLog
from copyproof.scratch import new_scratch_path


def repair_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply row-level repairs to a copy of each target table and verify the result."""
    output_dir = output_dir or new_scratch_path(spark, "repair")
    return repair.repair_targets(tables.pairs(spark, data_dir), output_dir)


def reload_mismatched_chunks(
    spark: SparkSession,
    data_dir: str,
    num_ranges: int = KEY_RANGES,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair a copy of the target charges by reloading its mismatched key ranges."""
    charges = tables.pair(spark, data_dir, "charges", num_ranges)
    output_dir = output_dir or new_scratch_path(spark, "reload")
    return repair.reload_mismatched_ranges(charges, output_dir).ranges


def apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a copy of the target invoices with the change feed applied."""
    invoices_df, changes_df = tables.read_all(
        spark, data_dir, "tgt_invoices", "invoice_changes"
    )
    output_dir = output_dir or new_scratch_path(spark, "catch-up")
    return catch_up.apply_changes(invoices_df, changes_df, INVOICE_FEED, output_dir)


def compute_incremental_checksums(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the target invoice checksums incrementally from weekly change feed batches."""
    invoices_df, changes_df = tables.read_all(
        spark, data_dir, "tgt_invoices", "invoice_changes"
    )
    table = Table("invoices", "target", invoices_df, tables.KEYS["invoices"])
    state_dir = state_dir or new_scratch_path(spark, "ledger")
    ledger = catch_up.ChecksumLedger(spark, state_dir, table, INVOICE_FEED)
    for batch in catch_up.weekly_batches(changes_df, INVOICE_FEED):
        ledger.take_in(batch)
    return ledger.checksums


def recheck_after_catch_up(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report invoice mismatches as resolved, still open or new after applying the change feed."""
    invoices = tables.pair(spark, data_dir, "invoices")
    changes_df = tables.read(spark, data_dir, "invoice_changes")
    findings_log = FindingsLog(spark, state_dir or new_scratch_path(spark, "findings"))
    findings_log.record(1, row_diff([invoices]))
    merged_df = changes.merge_changes(invoices.target, changes_df, INVOICE_FEED).drop(
        "origin"
    )
    findings_log.record(2, row_diff([replace(invoices, target=merged_df)]))
    return findings_log.findings.drop("pair", "run")


def version_aware_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff invoices, distinguishing replication lag from data corruption."""
    changes_df = tables.read(spark, data_dir, "invoice_changes")
    return changes.version_aware_diff(
        tables.pair(spark, data_dir, "invoices"), changes_df, INVOICE_FEED
    )
