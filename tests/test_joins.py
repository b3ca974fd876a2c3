import pytest
from pyspark.sql import functions as F

from costward.operators import joins
from costward.operators.joins import Lookup
from costward.workspace import create_local_df
from tests.builders import column
from tests.comparison import assert_same_rows

ROWS = [("hot", 0)] * 40 + [(None, 1), (None, 2), ("", 3), ("rare", 4), ("unknown", 5)]
LOOKUP_VALUES = {"hot": "H", None: "N", "rare": "R", "unused": "U"}
EXPECTED = {
    "inner": [(key, n, LOOKUP_VALUES[key]) for key, n in ROWS if key in LOOKUP_VALUES],
    "left": [(key, n, LOOKUP_VALUES.get(key)) for key, n in ROWS],
    "left_semi": [(key, n) for key, n in ROWS if key in LOOKUP_VALUES],
    "left_anti": [(key, n) for key, n in ROWS if key not in LOOKUP_VALUES],
}


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
@pytest.mark.parametrize("how", EXPECTED)
def test_broadcast_and_salted_joins_are_equivalent_and_null_safe(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup = Lookup(
        create_local_df(spark, list(LOOKUP_VALUES.items()), "key string, fact string"),
        ["key"],
    )
    joined_df = lookup.attach_to(
        create_local_df(spark, ROWS, "key string, n int").repartition(5), how
    )
    assert_same_rows(joined_df.collect(), EXPECTED[how])


def test_lookup_reports_uncompressed_size(spark):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    assert Lookup(lookup_df, ["id"]).size_in_bytes > 1_000_000


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, setting):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    df = spark.range(0, 30_000, numPartitions=8).select(skewed_key)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = Lookup(spark.range(30_000), ["id"]).attach_to(df)
    partition_ids = joined_df.select(F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert len(partition_ids) == 30_000
    assert partition_ids.value_counts().max() < 30_000 / 6


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_key_filter_avoids_shuffling_unmatched_rows(spark, as_if_huge, stages_of, how):
    lookup = Lookup(spark.range(0, 50_000, 100), ["id"])
    stages = stages_of(lambda: lookup.attach_to(spark.range(50_000), how).collect())
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 3_000


@pytest.mark.parametrize("words", [1, 20, 1000], ids=["full", "crowded", "roomy"])
def test_key_filter_size_does_not_affect_join_result(
    spark, as_if_huge, monkeypatch, words
):
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", words)
    lookup = Lookup(spark.range(0, 1500, 3), ["id"])
    df = spark.range(1500).select(F.col("id").cast("int"))
    assert column(lookup.attach_to(df, "left_semi"), "id") == list(range(0, 1500, 3))
    assert column(lookup.attach_to(df, "left_anti"), "id") == [
        n for n in range(1500) if n % 3
    ]
