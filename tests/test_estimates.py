"""Tests for sketch accuracy against exact results, and for the risk model on held-out data."""

import os
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pandas as pd
import pytest

from copyproof import TablePair
from copyproof.billing import estimates
from copyproof.billing.sql import build_statement
from copyproof.operators import key_filter, sketches
from tests.support import make_pair, collect_rows, run_sql


@pytest.fixture
def large_pair(spark) -> TablePair:
    """Return a pair too large for any sketch to be exact, with 20,000 missing and 10,000 extra rows."""
    source_df, target_df = (
        spark.range(*bounds, numPartitions=8).selectExpr(
            "id * id + 9000000000000000001 AS id"
        )
        for bounds in [(0, 300_000), (20_000, 310_000)]
    )
    return TablePair("t", source_df, target_df, ("id",), chunks=10)


def test_approx_distinct_counts_are_within_tolerance(spark, rough_dir):
    exact_query = f"""
        SELECT pair, column_name, count(DISTINCT nullif(text, '∅')) FILTER (side = 'source'),
               count(DISTINCT nullif(text, '∅')) FILTER (side = 'target')
        FROM ({build_statement("stored_cells")}) GROUP BY ALL"""
    actual = sorted(
        collect_rows(estimates.compare_approx_distinct_counts(spark, rough_dir))
    )
    for row, expected in zip(
        actual, sorted(collect_rows(run_sql(exact_query, rough_dir))), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:4] == pytest.approx(expected[2:], rel=0.05, abs=2)
        assert row[4] == (abs(row[2] - row[3]) > max(row[2:4]) / 10)


def test_approx_quantiles_are_within_rank_error(spark, rough_dir):
    actual = collect_rows(estimates.compare_approx_quantiles(spark, rough_dir))
    assert len(actual) == 2 * len(estimates.PERCENTILES)
    for pair, percentile, *values in actual:
        for side, value in zip(("src", "tgt"), values):
            query = (
                f"SELECT amount FROM {side}_{pair} WHERE amount IS NOT NULL ORDER BY 1"
            )
            amounts = run_sql(query, rough_dir)["amount"].to_pylist()
            rank = percentile / 100 * len(amounts)
            tolerance = len(amounts) / 1000 + 1
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= rank <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision_and_are_null_for_all_null_input(spark):
    amount = Decimal("99999999999999.9997")
    pair = make_pair(spark, "id int, amount decimal(18,4)", [(1, amount)], [(1, None)])
    result_df = sketches.approx_quantile_compare([pair], "amount", [50])
    assert collect_rows(result_df) == [("t", 50, amount, None)]


def test_chunk_bounds_are_source_keys_and_split_rows_evenly(large_pair):
    chunks = sorted(collect_rows(sketches.approx_chunk_bounds(large_pair)))
    chunk_ids, lower_bounds, upper_bounds, source_counts, target_counts = zip(*chunks)
    assert (
        chunk_ids == tuple(range(1, 11))
        and lower_bounds == (None, *upper_bounds[:-1])
        and upper_bounds[-1] is None
    )
    assert (sum(source_counts), sum(target_counts)) == (300_000, 290_000)
    for chunk_id, upper_bound in enumerate(upper_bounds[:-1], 1):
        cumulative_count = sum(source_counts[:chunk_id])
        assert abs(cumulative_count - 30_000 * chunk_id) <= 301
        assert upper_bound == (cumulative_count - 1) ** 2 + 9000000000000000001


def test_chunk_bounds_with_fewer_keys_than_chunks(spark):
    pair = make_pair(spark, "id long", [(n,) for n in range(49)], [(None,), (-5,)])
    actual = sorted(collect_rows(sketches.approx_chunk_bounds(pair)))
    assert [row[3:] for row in actual] == [(1, 1), *[(1, 0)] * 47, (1, 1)]


def test_estimates_diff_size_beyond_sketch_capacity(large_pair):
    identical_pair = TablePair(
        "same", large_pair.source, large_pair.source.repartition(3)
    )
    row_sketches = sketches.build_row_set_sketches(
        large_pair.tables + identical_pair.tables
    )
    identical_estimate, mismatched_estimate = sorted(
        collect_rows(sketches.approx_diff_size(row_sketches))
    )
    assert identical_estimate[2:] == (0, 0)
    assert mismatched_estimate[1] == pytest.approx(310_000, rel=0.03)
    assert mismatched_estimate[2:] == pytest.approx((20_000, 10_000), rel=0.1)


def test_billing_diff_size_estimate_matches_exact_counts(spark, rough_dir):
    exact_query = f"""
        SELECT pair, count(*), count(*) FILTER (last = 'source'), count(*) FILTER (first = 'target')
        FROM (SELECT pair, min(side) AS first, max(side) AS last
              FROM ({build_statement("canonical_rows")}) GROUP BY pair, canonical_row)
        GROUP BY pair"""
    result_df = estimates.estimate_diff_size(spark, rough_dir)
    assert sorted(collect_rows(result_df)) == sorted(
        collect_rows(run_sql(exact_query, rough_dir))
    )


def test_key_filter_reports_only_missing_keys_with_high_recall(large_pair):
    source, target = large_pair.tables
    reported_keys = collect_rows(
        key_filter.keys_not_in_filter(source, key_filter.build_key_filter(target))
    )
    assert set(reported_keys) <= {(n * n + 9000000000000000001,) for n in range(20_000)}
    assert len(set(reported_keys)) == len(reported_keys) > 19_900


def test_screening_detects_missing_charge_keys(spark, rough_dir):
    query = """SELECT invoice_id, line_no FROM src_charges
        EXCEPT SELECT invoice_id, line_no FROM tgt_charges"""
    missing_keys = set(collect_rows(run_sql(query, rough_dir)))
    reported_keys = set(collect_rows(estimates.screen_missing_keys(spark, rough_dir)))
    assert reported_keys <= missing_keys and len(reported_keys) >= 0.95 * len(
        missing_keys
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_outperforms_monthly_rate_baseline_on_holdout(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels_query = f"""
        SELECT invoice_id, row_key IS NOT NULL AS truth, strftime(issued_at, '%Y-%m') AS month,
               md5(invoice_id::VARCHAR) < '4' AS held_out
        FROM src_invoices
        LEFT JOIN ({build_statement("row_diff")})
          ON pair = 'invoices' AND row_key = invoice_id::VARCHAR"""
    labels_pdf = (
        run_sql(labels_query, data_dir).to_pandas().set_index("invoice_id").sort_index()
    )
    holdout_pdf = labels_pdf[labels_pdf.held_out]
    monthly_rates = labels_pdf[~labels_pdf.held_out].groupby("month").truth.mean()

    scored_pdf = (
        estimates.train_mismatch_risk_model(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    scored_pdf = scored_pdf.set_index("invoice_id").sort_index()
    assert scored_pdf.damaged.to_dict() == holdout_pdf.truth.to_dict()
    assert scored_pdf.risk.between(0, 1).all() and (tmp_path / "risk_model").is_dir()
    baseline_auc = area_under_curve(
        holdout_pdf.month.map(monthly_rates), holdout_pdf.truth
    )
    assert area_under_curve(scored_pdf.risk, scored_pdf.damaged) > baseline_auc
