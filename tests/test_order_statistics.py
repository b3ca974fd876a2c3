"""Tests for quantiles, ranks and outlier trimming against brute-force reference implementations."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from costward.operators.quantiles import exact_quantile, exact_quantiles
from costward.operators.ranks import with_rank_counts, with_running_total
from costward.operators.trimming import trim_high_outliers
from costward.workspace import create_local_df
from tests.comparison import assert_same_rows

rng = random.Random(4)
GROUPS = {
    "heavy tail": [rng.lognormvariate(5, 1.5) for _ in range(20_000)],
    "a third tied": [
        rng.choice([1250.0, rng.gauss(0, 2e3), -rng.random()]) for _ in range(900)
    ],
    "one cell": [1e6 + rng.expovariate(1) for _ in range(3000)],
    "neighbours": [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0)] * 300,
    "zeros": [0.0, -0.0] * 300 + [5e-324, -5e-324],
    "all equal": [0.1] * 37,
    "single": [7.0],
    None: [1.0, 2.0, 3.0, 100.0],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (group, value)
        for group, group_values in GROUPS.items()
        for value in group_values
    ]
    return create_local_df(spark, rows, "group string, value double").repartition(
        5, "value"
    )


def assert_quantiles_match(df):
    quantiles = [0, 0.25, 1 / 3, 0.5, 0.99, 1]
    actual = exact_quantiles(df, "value", quantiles, by=["group"]).collect()
    assert len(actual) == len(GROUPS) * len(quantiles)
    for group, quantile, value, count, count_above in actual:
        group_values = GROUPS[group]
        assert value == pytest.approx(np.quantile(group_values, quantile), rel=1e-13)
        assert (count, count_above) == (
            len(group_values),
            sum(x > value for x in group_values),
        )


def test_quantiles_match_numpy(values):
    assert_quantiles_match(values)


def test_quantiles_match_numpy_when_buckets_are_too_large_to_sort(values, as_if_huge):
    assert_quantiles_match(values)


def test_quantile_ignores_null_and_non_finite_values(spark):
    invalid_rows = [(None,), (math.nan,), (math.inf,)]
    df = create_local_df(
        spark, [(1.0,), (2.0,), (3.0,), (100.0,), *invalid_rows], "value double"
    )
    assert exact_quantile(df, "value", 0.99) == pytest.approx(97.09)
    assert (
        exact_quantile(
            create_local_df(spark, invalid_rows, "value double"), "value", 0.5
        )
        is None
    )


def test_quantile_outside_unit_interval_raises(values):
    with pytest.raises(ValueError):
        exact_quantile(values, "value", 99)


def test_rank_counts_match_sorted_reference(values):
    ranked_df = with_rank_counts(values, "value", {"all": [], "own": ["group"]})
    all_sorted = np.sort(np.concatenate(list(GROUPS.values())))

    def get_rank_counts(sorted_values, value):
        bounds = (
            int(np.searchsorted(sorted_values, value, side))
            for side in ("left", "right")
        )
        return *bounds, len(sorted_values)

    expected = [
        (
            group,
            value,
            *get_rank_counts(all_sorted, value),
            *get_rank_counts(group_sorted, value),
        )
        for group, group_values in GROUPS.items()
        for group_sorted in [np.sort(group_values)]
        for value in group_values
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_ranking_spreads_skewed_value_across_partitions(spark, setting):
    skewed_value = (
        F.when(F.col("id") % 3 == 0, 1250).otherwise(F.col("id")).cast("double")
    )
    df = spark.range(0, 60_000, numPartitions=16).select(skewed_value.alias("value"))
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_rank_counts(df, "value", {"all": []})
    partitions_pdf = ranked_df.select(
        "all_below", F.spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf["task"].value_counts().max() < 60_000 / 4


def test_running_totals_match_with_and_without_bucketing(values):
    weighted_df = values.withColumn("weight", F.length(F.col("value").cast("string")))
    bucketed_rows, unbucketed_rows = (
        with_running_total(
            weighted_df, "value", "weight", ["group"], small_groups
        ).collect()
        for small_groups in (False, True)
    )
    assert_same_rows(bucketed_rows, unbucketed_rows)


def reference_trim(group_values):
    inliers, iterations = group_values, 0
    while len(inliers) > 1:
        cutoff = statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        if max(inliers) <= cutoff:
            return (
                len(group_values),
                len(group_values) - len(inliers),
                iterations,
                statistics.mean(inliers),
                cutoff,
            )
        inliers, iterations = [
            value for value in inliers if value <= cutoff
        ], iterations + 1
    return 1, 0, 0, inliers[0], None


def test_trimming_matches_iterative_reference(values):
    expected = {
        group: reference_trim(group_values) for group, group_values in GROUPS.items()
    }
    assert expected["heavy tail"][2] > 20
    trimmed_df = trim_high_outliers(values, F.col("value"), ["group"])
    assert_same_rows(
        trimmed_df.collect(), [(group, *stats) for group, stats in expected.items()]
    )
