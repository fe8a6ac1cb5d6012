"""Chunk-level checksums and mismatch drill-down for the billing tables."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.model import DEFAULT_CHUNKS, TablePair, flatten_pairs
from copyproof.operators import checksums, chunking, drill_down, key_ranges
from copyproof.scratch import new_scratch_path
from copyproof.sources.reports import write_report

KEY_RANGES = 1_000
PARTITION_DATE_COLUMNS = {"invoices": "issued_at", "charges": "service_on"}


def assign_chunks(
    spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Assign each charge to a chunk, once with keys sorted by value and once lexicographically."""
    charges = tables.pair(spark, data_dir, "charges")
    key_dfs = [table.rows.select(*charges.keys) for table in charges.tables]
    ordering_pairs = [
        TablePair(
            key_order, *key_dfs, charges.keys, chunks, text_order=key_order == "text"
        )
        for key_order in ("value", "text")
    ]
    chunked_df = chunking.assign_chunks(flatten_pairs(ordering_pairs))
    return chunked_df.selectExpr("side", "pair AS key_order", *charges.keys, "chunk_id")


def compute_chunk_checksums(
    spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Compute the checksum and row count of each equal-count chunk in all eight tables."""
    return checksums.chunk_checksums(
        flatten_pairs(tables.pairs(spark, data_dir, chunks=chunks))
    )


def compare_chunks(
    spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Return the equal-count chunks that differ between source and target."""
    return checksums.compare_chunks(tables.pairs(spark, data_dir, chunks=chunks))


def compare_hash_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched chunks, bucketed by key hash. This is the cheapest full-content check."""
    return checksums.hash_chunk_compare(tables.pairs(spark, data_dir))


def compare_range_chunks(
    spark: SparkSession, data_dir: str, num_ranges: int = KEY_RANGES
) -> DataFrame:
    """Compare source and target over the same key ranges to identify which ranges to reload."""
    return key_ranges.range_chunk_compare(
        tables.pairs(spark, data_dir, chunks=num_ranges)
    )


def compare_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoices by issue date and charges by service date, with a status for each day."""
    pairs = tables.pairs(spark, data_dir, *PARTITION_DATE_COLUMNS)
    return checksums.daily_partition_compare(pairs, PARTITION_DATE_COLUMNS)


def diagnose_mismatched_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify chunk mismatches as data differences or boundary shifts, and write ``bad_rows``."""
    diagnosis = drill_down.drill_mismatched_chunks(tables.pairs(spark, data_dir))
    write_report(
        diagnosis.bad_rows, output_dir or new_scratch_path(spark, "reports"), "bad_rows"
    )
    return diagnosis.chunks


def localize_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow mismatches down to slices of at most 16 rows per side."""
    return drill_down.narrow_mismatches(tables.pairs(spark, data_dir))


def find_missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows missing from each target table as key ranges."""
    return key_ranges.missing_key_ranges(tables.pairs(spark, data_dir))
