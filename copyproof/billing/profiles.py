"""Data profiling and control totals for the billing tables, without row-level matching."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.billing.tables import CODE_COLUMNS
from copyproof.model import flatten_pairs
from copyproof.operators import key_search, keys, profiles, totals

CREATION_TIME_COLUMNS = {
    "accounts": "opened_on",
    "invoices": "issued_at",
    "charges": "service_on",
}


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target null counts, distinct counts, lengths and min/max per column."""
    return profiles.column_profile_compare(tables.pairs(spark, data_dir))


def detect_value_frequency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return code values whose frequency differs between source and target."""
    pairs = tables.pairs(spark, data_dir, *CODE_COLUMNS)
    return profiles.value_frequency_drift(pairs, CODE_COLUMNS)


def compute_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice counts and amounts per side by currency and issue month, with subtotals."""
    invoices = tables.pair(spark, data_dir, "invoices")
    totals_df = totals.control_totals(invoices, "amount", "currency", "issued_at")
    return totals_df.withColumnRenamed("month", "issue_month")


def check_invoice_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that differ from their summed charges, and whether the migration caused it."""
    invoices, charges = tables.pairs(spark, data_dir, "invoices", "charges")
    return totals.check_balances(invoices, charges, "invoice_id", "amount")


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in the target."""
    return keys.duplicate_keys(tables.read_side_tables(spark, data_dir, "target")).drop(
        "side"
    )


def check_key_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table's first key column (its manifest key) is unique and increasing."""
    pairs = tables.pairs(spark, data_dir, *CREATION_TIME_COLUMNS)
    single_key_tables = flatten_pairs(
        replace(pair, keys=pair.keys[:1]) for pair in pairs
    )
    return keys.key_suitability(single_key_tables, CREATION_TIME_COLUMNS)


def find_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- and two-column candidate keys for each source table."""
    return key_search.candidate_keys(tables.read_side_tables(spark, data_dir, "source"))
