"""Test that skew handling spreads hot keys across tasks without changing results."""

import statistics

import pytest
from pyspark.sql import functions as F

from menuledger.operators import bloom
from menuledger.operators.frames import aggregate
from menuledger.operators.skew import (
    skew_safe_join,
    exact_median,
    distinct_value_positions,
    with_group_position,
)
from tests.brute_force import group_rows
from tests.support import (
    build_large_data_session,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)


@pytest.fixture(scope="module")
def cluster(spark):
    return build_large_data_session(spark, partitions=16)


@pytest.fixture(scope="module")
def lopsided(cluster):
    """Return a skewed DataFrame in which key 0 holds half of the rows."""
    return cluster.range(0, 12_000, 1, 24).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 97) AS key", "pmod(hash(id), 2000) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join(cluster, lopsided, how):
    skewed_df = lopsided.withColumn("key", F.expr("nullif(key, 5)"))
    lookup_df = cluster.range(0, 90).selectExpr("id AS key", "id * 10 AS found")
    assert_same_rows(
        collect_rows(
            skew_safe_join(skewed_df, lookup_df, ["key"], how, rows_per_slice=50)
        ),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_identical_rows_across_partitions(cluster, lopsided):
    joined_df = skew_safe_join(
        lopsided.select("key"),
        cluster.range(97).selectExpr("id AS key", "id AS found"),
        ["key"],
        rows_per_slice=200,
    )
    partition_sizes = collect_by_key(
        joined_df.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("found").alias("n")
        ),
        "task",
        "n",
    )
    assert max(partition_sizes.values()) < 12_000 / 6


def test_group_positions_match_window_functions(lopsided):
    expected_df = lopsided.selectExpr(
        "*",
        "rank() OVER (PARTITION BY key ORDER BY value) - 1 AS weight_before",
        "count(1) OVER (PARTITION BY key) AS group_weight",
    )
    assert_same_rows(
        collect_rows(with_group_position(lopsided, ["key"], ["value"])),
        collect_rows(expected_df),
    )


def test_medians_are_exact(lopsided):
    medians = aggregate(
        distinct_value_positions(lopsided, ["key"], "value"),
        ["key"],
        median=exact_median("value"),
    )
    groups = group_rows(collect_rows(lopsided), "key")
    assert collect_by_key(medians, "key", "median") == {
        key: statistics.median(row["value"] for row in rows)
        for key, rows in groups.items()
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    candidates_df = bloom.filter_possible_matches(df, df.filter("id % 100 = 7"), "id")
    true_positives, candidate_count = candidates_df.selectExpr(
        "count_if(id % 100 = 7)", "count(1)"
    ).first()
    assert true_positives == 2000 and candidate_count < 2010
