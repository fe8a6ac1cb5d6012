"""Row-level and cell-level diffs between the source and target billing tables."""

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.frames import create_local_df
from copyproof.model import Table, TablePair
from copyproof.operators import cells, column_search, hotspots, patterns, rows, sampling
from copyproof.operators.mapping import align_columns
from copyproof.scratch import new_scratch_path
from copyproof.sources.reports import write_report

INVOICE_TOLERANCES = cells.Tolerances(
    within={
        "amount": Decimal("0.01"),
        "fx_rate": Decimal("0.000001"),
        "issued_at": timedelta(seconds=1),
    },
    ignore=("row_version", "updated_at"),
    ignore_case=("status",),
    empty_as_null=True,
)


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of rows that are missing, extra, duplicated or changed in the target."""
    return rows.row_diff(tables.pairs(spark, data_dir))


def diff_rows_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same keys as ``row_diff``, shuffling only slices with mismatched fingerprints."""
    return rows.prefiltered_row_diff(tables.pairs(spark, data_dir))


def diff_rows_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the source and target charges as multisets of rows, without a join key."""
    return rows.keyless_diff(tables.pair(spark, data_dir, "charges"))


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed cell with its source and target values."""
    return cells.cell_diff(tables.pairs(spark, data_dir))


def compute_column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of mismatched rows for each column."""
    return cells.column_mismatch_rates(tables.pairs(spark, data_dir))


def classify_diff_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed cells in each column by known cause."""
    return cells.count_diff_causes(tables.pairs(spark, data_dir))


def cluster_diff_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group changed rows by their common edit patterns."""
    return patterns.cluster_diff_patterns(tables.pairs(spark, data_dir))


def find_value_recodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source-to-target mappings for recoded statuses, currencies, zones and tariffs."""
    pairs = tables.pairs(spark, data_dir, *tables.CODE_COLUMNS)
    return cells.value_recodings(pairs, tables.CODE_COLUMNS)


def count_masked_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells that differ only in ways that checksums ignore, such as padding."""
    return cells.masked_differences(tables.pairs(spark, data_dir))


def diff_with_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose differences exceed the agreed tolerances and block acceptance."""
    return cells.tolerant_diff(
        tables.pair(spark, data_dir, "invoices"), INVOICE_TOLERANCES
    )


def diff_json_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether account settings with different JSON strings are semantically equal."""
    return cells.json_diff(tables.pair(spark, data_dir, "accounts"), "settings")


def compare_account_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account with all its invoices and charges to determine cutover readiness."""
    pairs = tables.pairs(spark, data_dir, "accounts", "invoices", "charges")
    comparison_df = rows.compare_by_owner(pairs, "account_id")
    return comparison_df.withColumnRenamed("accounts_equal", "account_equal")


def sample_invoices_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten invoices per status and currency, alongside their target rows, for sign-off."""
    return sampling.audit_sample(
        tables.pair(spark, data_dir, "invoices"), ["status", "currency"]
    )


def estimate_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's mismatch rate from a 1-in-16 sample of keys."""
    return sampling.sampled_mismatch_rate(tables.pairs(spark, data_dir))


def compare_reshaped_invoices(
    source: DataFrame,
    target: DataFrame,
    column_mapping: Mapping[str, str],
    output_dir: str | None = None,
) -> DataFrame:
    """Diff invoices across different schemas and write the ``unpaired_columns`` report."""
    spark = source.sparkSession
    aligned = align_columns(
        TablePair("invoices", source, target, tables.KEYS["invoices"]), column_mapping
    )
    unpaired_df = create_local_df(
        spark, aligned.unpaired, "side string, column_name string"
    ).coalesce(1)
    write_report(
        unpaired_df,
        output_dir or new_scratch_path(spark, "reports"),
        "unpaired_columns",
    )
    diff_df = rows.row_diff([aligned.pair])
    return diff_df.selectExpr("try_cast(row_key AS BIGINT) AS invoice_id", "status")


def find_mismatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, codes, dates or combinations with unusually high invoice mismatch rates."""
    invoices = tables.pair(spark, data_dir, "invoices")
    source = invoices.side("source")
    dimensions = {
        "account_text": source.text("account_id"),
        "status_text": source.text("status"),
        "currency_text": source.text("currency"),
        "issue_month": f"trunc({source.day('issued_at')}, 'MONTH')",
        "update_day": source.day("updated_at"),
    }
    return hotspots.damage_hotspots(invoices, dimensions)


def infer_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the source-to-target mapping of the meters table's renamed and reordered columns."""
    source, target = tables.read_all(spark, data_dir, "src_meters", "tgt_meters")
    return column_search.infer_column_mapping(
        Table("meters", "source", source, ("meter_id",)),
        Table("meters", "target", target, ("device_id",)),
    )
