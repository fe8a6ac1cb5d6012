"""Fast approximations and fitted models for deciding where an exact check is worth the cost."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.model import flatten_pairs
from copyproof.operators import key_bitmap, learning, sketches
from copyproof.plans import risk
from copyproof.scratch import new_scratch_path
from copyproof.sources.reports import write_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compare_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's approximate distinct count between source and target."""
    return sketches.compare_approx_distinct(tables.pairs(spark, data_dir))


def compare_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target amount percentiles to detect rescaled or clipped values."""
    pairs = tables.pairs(spark, data_dir, "invoices", "charges")
    return sketches.approx_quantile_compare(pairs, "amount", PERCENTILES)


def estimate_chunk_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounds of 100 balanced invoice ID ranges for parallel reads and checks."""
    return sketches.approx_chunk_bounds(tables.pair(spark, data_dir, "invoices"))


def estimate_diff_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of differing rows from each side's sketches, saved as ``summaries``."""
    sketches_df = sketches.build_row_set_sketches(
        flatten_pairs(tables.pairs(spark, data_dir))
    )
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    return sketches.approx_diff_size(write_table(sketches_df, output_dir, "summaries"))


def screen_missing_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the target's ``key_bitmap`` and use it to find charges that are definitely missing."""
    source, target = tables.pair(spark, data_dir, "charges").tables
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    bitmap_df = write_table(
        key_bitmap.build_key_bitmap(target), output_dir, "key_bitmap"
    )
    return key_bitmap.keys_not_in_bitmap(source, bitmap_df)


def train_mismatch_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an invoice mismatch risk model, and return predictions for a 25% holdout."""
    return risk.learn_mismatch_risk(
        tables.pair(spark, data_dir, "invoices"),
        output_dir or new_scratch_path(spark, "models"),
        combine=[("issued_at", "currency"), ("issued_at", "status")],
    )


def estimate_amount_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the source-to-target scale factor of invoice amounts by currency and month."""
    invoices = tables.pair(spark, data_dir, "invoices")
    scaling_df = learning.learn_amount_scaling(
        invoices, "amount", "currency", "issued_at"
    )
    return scaling_df.withColumnsRenamed(
        {"month": "issue_month", "row_count": "invoices"}
    )
