"""Single-pass estimates from mergeable sketches, for when exact results are too expensive.

Each task builds a sketch of its own partition. The sketches are merged in two stages (tree
aggregation), so that no single task has to merge the sketches of all the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.reshape import unpivot_cases
from costward.operators.cleaning import fill_with_zero, flag_above
from costward.schema import HIGH_COST_QUANTILE, NPI, PAYMENT, SPECIALTY, STATE, YEAR
from costward.sources.dataset import read_providers
from costward.workspace import materialize

PERCENTILES = (25, 50, 75, 99)
# KLL sketches of this size have a normalized rank error below 0.0002 with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
# HyperLogLog sketches of 2^15 registers have a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
_TASKS_PER_MERGE = 512


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of zero-filled payments, per state and overall."""
    filled = fill_with_zero(read_providers(spark, data_dir), [PAYMENT])
    estimates = {
        percentile: {"payment": F.col("estimates")[index]}
        for index, percentile in enumerate(PERCENTILES)
    }
    return (
        _build_partial_sketches(filled, [STATE], _payment_sketch())
        .rollup(STATE)
        .agg(
            F.when(F.grouping(STATE) == 1, "all").otherwise("state").alias("scope"),
            _row_count(),
            _estimate_quantiles([percentile / 100 for percentile in PERCENTILES]).alias(
                "estimates"
            ),
        )
        .select("*", unpivot_cases("quantile_pct", estimates))
        .select("scope", STATE, "quantile_pct", "row_count", "payment")
    )


def approx_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows, flagging zero-filled payments above the estimated global 99th percentile."""
    providers = read_providers(spark, data_dir).select(NPI, YEAR, SPECIALTY, PAYMENT)
    filled = fill_with_zero(providers, [PAYMENT])
    estimate = F.when(F.count("*") > 0, _estimate_quantiles([HIGH_COST_QUANTILE])[0])
    (cutoff,) = (
        _build_partial_sketches(filled, [], _payment_sketch()).agg(estimate).first()
    )
    return flag_above(filled.withColumn("cutoff", F.lit(cutoff).cast("double")), cutoff)


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider counts per state, per specialty and overall, with row counts."""
    keys = ["scope", "group_value"]
    groups = {
        "state": {"group_value": F.col(STATE)},
        "specialty": {"group_value": F.col(SPECIALTY)},
    }
    ids = read_providers(spark, data_dir).select(NPI, unpivot_cases("scope", groups))
    partial = _build_partial_sketches(
        ids, keys, F.hll_sketch_agg(NPI, DISTINCT_SKETCH_BITS)
    )
    merge_aggs = [_row_count(), F.hll_union_agg("sketch").alias("sketch")]
    sketches = materialize(partial.groupBy(*keys).agg(*merge_aggs))
    # Every row has exactly one state, so merging the state sketches covers the whole table.
    overall = sketches.filter(F.col("scope") == "state").agg(
        F.lit("all").alias("scope"), *merge_aggs
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        *keys, "row_count", F.hll_sketch_estimate("sketch").alias("distinct_providers")
    )


def _build_partial_sketches(
    df: DataFrame, group_cols: Sequence[str], sketch: Column
) -> DataFrame:
    """Build a ``sketch`` and a ``row_count`` for each group and batch of input partitions."""
    batch_id = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    grouped = df.withColumn("share", batch_id).groupBy(*group_cols, "share")
    return grouped.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def _row_count() -> Column:
    return F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")


def _payment_sketch() -> Column:
    return F.kll_sketch_agg_double(PAYMENT, QUANTILE_SKETCH_SIZE)


def _estimate_quantiles(probabilities: list[float]) -> Column:
    merged = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    return F.kll_sketch_get_quantile_double(merged, F.lit(probabilities))
