"""Tests for the salted join used when a lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from copyproof.operators.joins import lookup
from copyproof.scratch import Saved
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CAST(CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id % 500 END AS INT) AS key"
    return spark.range(0, 120_000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def facts(spark):
    return spark.range(0, 500, 2).selectExpr("id AS key", "id * 10 AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, facts, how):
    result_df, expected_df = (
        joined_df.groupBy(*joined_df.columns).count()
        for joined_df in (
            lookup(rows, facts, ["key"], how, fits_broadcast=False),
            rows.join(facts, "key", how),
        )
    )
    assert_same_rows(result_df, collect_rows(expected_df))


def test_skewed_keys_are_spread_across_partitions(rows, facts):
    joined_df = lookup(rows, facts, ["key"], "left", fits_broadcast=False)
    key_partitions_df = joined_df.select("key", F.spark_partition_id()).distinct()
    partition_counts = dict(collect_rows(key_partitions_df.groupBy("key").count()))
    assert (
        partition_counts[8] > 2
        and partition_counts[None] > 2
        and partition_counts[11] == 1
    )


def test_broadcast_eligibility_uses_measured_size(spark, configure):
    assert Saved(spark.range(10)).fits_broadcast
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert not Saved(spark.range(10_000)).fits_broadcast
