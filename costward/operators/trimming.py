"""Iterative removal of high outliers per group (one-sided sigma clipping) in a few passes.

Trimming a heavy tail takes dozens of iterations, and scanning the table for each would be wasteful.
Only the highest values are ever removed, so all iterations can be simulated on a histogram that
stores each bin's count, mean and variance. The simulation is exact unless a cutoff falls inside a
bin. In that case the bins around every cutoff are subdivided in one extra pass and it is rerun.
A group's histogram grows with the number of iterations, not with the number of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.functions.numbers import clamp, log_bucket
from costward.operators.joins import Lookup
from costward.workspace import materialize

_BINS_PER_LOG_UNIT = 256
_SUB_BINS_PER_SPLIT = 256
# Cutoffs after the first inexact one are estimates, so bins within this many widths are split too.
_MARGIN_IN_BINS = 3
_BIN_COLUMNS = ("low", "high", "size", "mean", "squares", "_cell")
_STATE_TYPE = "struct<cutoff: double, cutoffs: array<double>, kept: bigint, kept_mean: double, done: boolean>"


def trim_high_outliers(
    df: DataFrame, value: Column, by: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Iteratively drop values over ``num_stddevs`` sample standard deviations above the group mean.

    Returns ``by``, ``value_count``, ``removed_count``, ``steps`` (iterations that removed values),
    ``trimmed_mean`` and the final ``cutoff``, which is null for a single value. Values must be
    finite and not null.
    """
    if num_stddevs < 0:
        raise ValueError(
            f"Expected a number of deviations that is not negative, got {num_stddevs}"
        )
    values = df.select(*by, value.alias("_value")).withColumn(
        "_cell", log_bucket(F.col("_value"), _BINS_PER_LOG_UNIT)
    )
    bins = _aggregate_bins(values, by)
    while True:
        simulation = materialize(_simulate_trimming(bins, by, num_stddevs))
        bins = _flag_bins_to_split(simulation, by)
        bins_to_split = Lookup(
            bins.filter("split").select(*by, "_cell", "low", "high"), [*by, "_cell"]
        )
        if bins_to_split.is_empty:
            break
        bins = (
            bins.filter(~F.col("split"))
            .drop("split")
            .unionByName(_split_bins(values, bins_to_split, by))
        )
    return simulation.select(
        *by,
        "value_count",
        (F.col("value_count") - F.col("outcome.kept")).alias("removed_count"),
        (F.size("outcome.cutoffs") - 1).alias("steps"),
        F.col("outcome.kept_mean").alias("trimmed_mean"),
        F.col("outcome.cutoff"),
    )


def _aggregate_bins(
    values: DataFrame, by: Sequence[str], sub_bin_keys: Sequence[str] = ()
) -> DataFrame:
    low, high = F.min("_value"), F.max("_value")
    bins = values.groupBy(*by, "_cell", *sub_bin_keys).agg(
        low.alias("low"),
        high.alias("high"),
        F.count("*").alias("size"),
        clamp(F.avg("_value"), low, high).alias("mean"),
        (F.var_pop("_value") * F.count("*")).alias("squares"),
    )
    return bins.drop(*sub_bin_keys)


def _split_bins(
    values: DataFrame, bins_to_split: Lookup, by: Sequence[str]
) -> DataFrame:
    """Re-aggregate the values in ``bins_to_split`` into equal-width sub-bins."""
    value = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    sub_bin = F.floor((value - low) / (high - low) * _SUB_BINS_PER_SPLIT)
    bin_values = bins_to_split.attach_to(values).filter(value.between(low, high))
    rebinned = bin_values.select(
        *values.columns, low.alias("_parent"), sub_bin.alias("_piece")
    )
    return _aggregate_bins(rebinned, by, ["_parent", "_piece"])


def _simulate_trimming(
    bins: DataFrame, by: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Return one row per group with its descending bins (``cells``) and trimming ``outcome``."""
    # For each bin, compute the cutoff that applies when it is the highest remaining bin. Shifting
    # by the group minimum keeps the variance numerically stable, and exactly zero for equal values.
    cumulative_window = Window.partitionBy(*by).orderBy("low")
    minimum = F.col("minimum")
    offset = F.col("mean") - minimum
    retained_count = F.sum("size").over(cumulative_window)
    mean_offset = F.sum(F.col("size") * offset).over(cumulative_window) / retained_count
    sum_squares = F.sum(F.col("squares") + F.col("size") * offset * offset).over(
        cumulative_window
    )
    sum_squared_deviations = F.greatest(
        sum_squares - retained_count * mean_offset * mean_offset, F.lit(0.0)
    )
    stddev = F.sqrt(F.try_divide(sum_squared_deviations, retained_count - 1))
    cumulative_stats = {
        "kept": retained_count,
        "kept_mean": minimum + mean_offset,
        "cutoff": minimum + mean_offset + num_stddevs * stddev,
    }
    bins_descending = F.sort_array(
        F.collect_list(F.struct(*_BIN_COLUMNS, *cumulative_stats)), asc=False
    )
    return (
        bins.withColumn("minimum", F.first("low").over(cumulative_window))
        .withColumns(cumulative_stats)
        .groupBy(*by)
        .agg(F.sum("size").alias("value_count"), bins_descending.alias("cells"))
        .withColumn("outcome", F.aggregate("cells", _initial_state(), _update_state))
    )


def _initial_state() -> Column:
    state = F.struct(F.lit(math.inf), F.array(), F.lit(0), F.lit(0.0), F.lit(False))
    return state.cast(_STATE_TYPE)


def _update_state(state: Column, cell: Column) -> Column:
    """Skip trimmed bins. The first retained bin sets the next cutoff or marks convergence."""
    cutoff = cell["cutoff"]
    converged = cutoff.isNull() | (cell["mean"] <= cutoff)
    cutoffs = F.array_append(state["cutoffs"], cutoff)
    next_state = F.struct(
        cutoff, cutoffs, cell["kept"], cell["kept_mean"], converged
    ).cast(_STATE_TYPE)
    return F.when(state["done"] | (cell["mean"] > state["cutoff"]), state).otherwise(
        next_state
    )


def _flag_bins_to_split(simulation: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all bins, setting ``split`` on those near a cutoff in groups that are not yet exact."""

    def has_cutoff(low: Column, high: Column, margin: int) -> Column:
        padding = (high - low) * margin
        return F.exists(
            "cutoffs",
            lambda cutoff: (low - padding <= cutoff) & (cutoff < high + padding),
        )

    is_inexact = F.exists(
        "cells", lambda cell: has_cutoff(cell["low"], cell["high"], 0)
    )
    should_split = F.col("inexact") & has_cutoff(
        F.col("low"), F.col("high"), _MARGIN_IN_BINS
    )
    return (
        simulation.withColumn("cutoffs", F.array_compact("outcome.cutoffs"))
        .withColumn("inexact", is_inexact)
        .select(*by, "cutoffs", "inexact", F.inline("cells"))
        .select(*by, *_BIN_COLUMNS, should_split.alias("split"))
    )
