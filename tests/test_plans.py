"""Tests for the physical plan properties that determine performance at scale."""

import re

from copyproof.billing import chunks, differences, runs, tables
from copyproof.operators.catalog import discover_tables
from copyproof.operators.checksums import chunk_checksums
from tests.support import get_physical_plan


def count_scanned_columns(plan: str) -> list[int]:
    """Return the number of columns read by each Parquet scan, in ascending order."""
    column_lists = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return sorted(len(columns.split(",")) if columns else 0 for columns in column_lists)


def test_row_counts_scan_no_columns(spark, data_dir):
    assert (
        count_scanned_columns(get_physical_plan(runs.count_rows(spark, data_dir)))
        == [0] * 8
    )


def test_equal_count_chunks_scan_all_columns_only_once(spark, data_dir):
    charges = tables.pair(spark, data_dir, "charges").side("source")
    assert count_scanned_columns(get_physical_plan(chunk_checksums([charges]))) == [
        2,
        8,
    ]


def test_all_eight_tables_share_one_shuffle_without_sorting(spark, data_dir):
    for job in (chunks.compare_hash_chunks, differences.row_diff):
        plan = get_physical_plan(job(spark, data_dir))
        assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort")) == (
            8,
            1,
            0,
        )


def test_cells_are_formatted_within_aggregation(spark, data_dir):
    plan_lines = get_physical_plan(differences.diff_cells(spark, data_dir)).splitlines()
    assert not [
        line for line in plan_lines if "Project" in line and "format_string" in line
    ]


def test_stratified_sampling_applies_group_limit_before_shuffle(
    spark, data_dir, monkeypatch
):
    plans = []
    materialize = differences.sampling.Saved
    monkeypatch.setattr(
        differences.sampling,
        "Saved",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    differences.sample_invoices_for_audit(spark, data_dir)
    assert re.search(r"WindowGroupLimit .* Partial", plans[0])


def test_schema_filter_is_pushed_down_to_both_catalog_scans(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        discover_tables(tables.catalog(spark, data_dir), "BILLING")
    )
    assert plan.count("EqualTo(schema_name,BILLING)") == plan.count("FileScan") == 2
