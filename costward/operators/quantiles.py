"""Exact, interpolated quantiles without a full sort or shuffle of the table.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
scans the values twice instead. The first pass builds a histogram of bounded size to locate the
buckets that contain the target ranks. The second sorts only the values in those buckets, typically
under one percent of the rows.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.functions.numbers import as_column, finite, log_bucket
from costward.functions.reshape import unpivot_cases
from costward.operators.joins import Lookup
from costward.operators.ranks import ROWS_PER_SORT, with_running_total

# Adjacent histogram buckets differ by about three percent in value.
_BUCKETS_PER_LOG_UNIT = 32


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and quantile, linearly interpolated at 0-based rank ``q * (n - 1)``.

    The columns are ``by``, ``quantile``, ``quantile_value``, ``value_count`` (n) and
    ``count_above`` (values strictly above ``quantile_value``). Only finite values are included,
    and groups without any are omitted.
    """
    if not quantiles or not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError(f"Expected quantiles between 0 and 1, got {list(quantiles)}")
    values = (
        df.select(*by, finite(as_column(value).cast("double")).alias("_value"))
        .filter(F.col("_value").isNotNull())
        .withColumn("_cell", log_bucket(F.col("_value"), _BUCKETS_PER_LOG_UNIT))
    )
    bucket_keys = [*by, "_cell"]
    buckets = Lookup(_find_quantile_buckets(values, quantiles, by), bucket_keys)
    all_buckets_small = (
        buckets.facts.filter(F.col("_rows") > ROWS_PER_SORT).filter("_varies").isEmpty()
    )
    distinct_values = (
        buckets.attach_to(values)
        .groupBy(*bucket_keys, "_before", "value_count", "_value")
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = with_running_total(
        distinct_values, "_value", "_rows", bucket_keys, all_buckets_small
    )
    rows_before = F.col("_before") + F.col("running_total") - F.col("_rows")
    return _interpolate(
        cumulative_counts.withColumn("_before", rows_before), quantiles, by
    )


def exact_quantile(df: DataFrame, value: Column | str, quantile: float) -> float | None:
    """Return one quantile of the whole table, or ``None`` if there are no finite values."""
    row = exact_quantiles(df, value, [quantile]).first()
    return row["quantile_value"] if row else None


def quantile_columns(
    df: DataFrame,
    value: Column | str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Return ``value_count`` and the named quantile columns for each group with finite values."""
    columns = [
        F.max(F.when(F.col("quantile") == quantile, F.col("quantile_value"))).alias(
            name
        )
        for name, quantile in quantiles.items()
    ]
    quantiles_df = exact_quantiles(df, value, list(quantiles.values()), by)
    return quantiles_df.groupBy(*by, "value_count").agg(*columns)


def exact_median(
    df: DataFrame, value: Column | str, by: Sequence[str], name: str
) -> DataFrame:
    """Return the median as column ``name`` for each group with finite values."""
    return exact_quantiles(df, value, [0.5], by).select(
        *by, F.col("quantile_value").alias(name)
    )


def _find_quantile_buckets(
    values: DataFrame, quantiles: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return the buckets containing the target ranks, with row count, offset and group size."""
    group_window = Window.partitionBy(*by)
    histogram = (
        values.groupBy(*by, "_cell")
        .agg(
            F.count("*").alias("_rows"),
            (F.min("_value") < F.max("_value")).alias("_varies"),
        )
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_cell")) - F.col("_rows"),
        )
        .withColumn("value_count", F.sum("_rows").over(group_window))
    )
    return (
        _match_quantile_ranks(histogram, quantiles)
        .select(*histogram.columns)
        .distinct()
    )


def _match_quantile_ranks(
    rank_ranges: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Match each quantile to the one or two rank ranges that contain its lower and upper ranks.

    A range covers ``_rows`` ranks starting at ``_before``. Ranks use integer arithmetic, since a
    floating-point product can fall just below an exact integer rank.
    """
    positions = {}
    for quantile in quantiles:
        numerator, denominator = (
            Fraction(quantile).limit_denominator(10**12).as_integer_ratio()
        )
        scaled_rank = (F.col("value_count") - 1).cast("decimal(19,0)") * numerator
        positions[float(quantile)] = {
            "_rank": F.call_function("div", scaled_rank, F.lit(denominator)),
            "_fraction": (scaled_rank % denominator).cast("double") / denominator,
        }
    lower_rank = F.col("_rank")
    upper_rank = F.col("_rank") + F.ceil("_fraction")
    return rank_ranges.select("*", unpivot_cases("quantile", positions)).filter(
        (F.col("_before") <= upper_rank)
        & (F.col("_before") + F.col("_rows") > lower_rank)
    )


def _interpolate(
    values: DataFrame, quantiles: Sequence[float], by: Sequence[str]
) -> DataFrame:
    lower, upper = F.min("_value"), F.max("_value")
    interpolated = lower + (upper - lower) * F.col("_fraction")
    cumulative_count = F.col("_before") + F.col("_rows")
    count_at_most = F.when(interpolated < upper, F.min(cumulative_count)).otherwise(
        F.max(cumulative_count)
    )
    return (
        _match_quantile_ranks(values, quantiles)
        .groupBy(*by, "quantile", "value_count", "_fraction")
        .agg(
            interpolated.alias("quantile_value"),
            (F.col("value_count") - count_at_most).alias("count_above"),
        )
        .select(*by, "quantile", "quantile_value", "value_count", "count_above")
    )
