"""Trial load and cutover sign-off for the billing tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.operators import changes, fit, sequences
from copyproof.plans import signoff
from copyproof.plans import trial_load as rehearsal
from copyproof.scratch import new_scratch_path


def run_trial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count source rows that would load unchanged and rejected rows by reason. Write both sets."""
    pairs = tables.pairs(spark, data_dir)
    source_tables = [pair.side("source") for pair in pairs]
    max_lengths = fit.declared_lengths(
        tables.catalog(spark, data_dir), tables.TARGET_SCHEMA, source_tables
    )
    output_dir = output_dir or new_scratch_path(spark, "trial")
    return rehearsal.trial_load(pairs, max_lengths, tables.FOREIGN_KEYS, output_dir)


def run_cutover_signoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the target invoices, then accept, block or reject each table."""
    pairs = {pair.name: pair for pair in tables.pairs(spark, data_dir)}
    changes_df = tables.read(spark, data_dir, "invoice_changes")
    merged_df = changes.merge_changes(
        pairs["invoices"].target, changes_df, tables.INVOICE_FEED
    )
    pairs["invoices"] = replace(pairs["invoices"], target=merged_df.drop("origin"))
    output_dir = output_dir or new_scratch_path(spark, "signoff")
    return signoff.sign_off(list(pairs.values()), tables.FOREIGN_KEYS, output_dir).drop(
        "error"
    )


def compute_sequence_restart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next available value of each numeric key, for resetting target sequences."""
    changes_df = tables.read(spark, data_dir, "invoice_changes")
    return sequences.compute_restart_values(
        tables.pairs(spark, data_dir), tables.FOREIGN_KEYS, changes_df
    )
