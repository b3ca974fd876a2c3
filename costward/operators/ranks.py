"""Exact ranks and running totals within groups of any size.

A plain window sorts each group in one task. This module first range-partitions the values into
slices with roughly equal row counts. Each slice is sorted independently, and a small table of slice
totals provides its offset. Each boundary value gets its own slice. Those rows are all tied and need
no sorting, so a skewed value can be spread over as many partitions as needed. The rows are shuffled
once: the totals are broadcast if small, and otherwise co-partitioned with their slices.

Values must be finite doubles. The input is evaluated several times, so it must be
deterministic.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.operators.joins import Lookup, join_on
from costward.workspace import materialize, get_shuffle_partitions

# Maximum number of narrow rows from one group to sort in a single task.
ROWS_PER_SORT = 1_000_000
_BOUNDARIES_PER_PARTITION = 4
_MAX_BOUNDARIES = 20_000
_SLICE_KEYS = ("_task", "_slice")


def with_rank_counts(
    df: DataFrame, value: str, rankings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank each row by ``value`` within its group, for several groupings at once.

    ``rankings`` maps a name to grouping columns. Each adds three counts of the group's rows:
    ``<name>_below`` (smaller values), ``<name>_at_most`` (smaller or equal values) and
    ``<name>_count`` (all values). Rows with a null value are not counted and get nulls.
    All rankings share one shuffle.
    """
    sliced = _with_slices(df, value)
    ranked = _repartition_slices(sliced)
    counts = {}
    for name, by in rankings.items():
        slice_window = Window.partitionBy(*_SLICE_KEYS, *by).orderBy(value)
        below_col = f"{name}_below"
        at_most_col = f"{name}_at_most"
        ranked = ranked.withColumns(
            {
                below_col: F.rank().over(slice_window) - 1,
                at_most_col: F.count("*").over(slice_window),
            }
        )
        offset = F.col(f"_{name}_before")
        cumulative_count = F.col(f"_{name}_through")
        counts[below_col] = offset + F.col(below_col)
        counts[at_most_col] = F.when(
            _is_between_boundaries(), offset + F.col(at_most_col)
        ).otherwise(cumulative_count)
    totals = _slice_totals(sliced, F.lit(1), rankings)
    count_columns = [
        f"{name}_{suffix}"
        for name in rankings
        for suffix in ("below", "at_most", "count")
    ]
    result = _join_slice_totals(ranked, totals).withColumns(counts)
    return result.select(*df.columns, *count_columns)


def with_running_total(
    df: DataFrame,
    value: str,
    weight: str,
    by: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Add ``running_total``, the group's sum of ``weight`` up to and including the row's ``value``.

    Values must not be null. If no group exceeds ``ROWS_PER_SORT`` rows, the caller can set
    ``small_groups`` to skip the extra passes needed for slicing.
    """
    if small_groups:
        group_window = Window.partitionBy(*by).orderBy(value)
        return df.withColumn("running_total", F.sum(weight).over(group_window))
    sliced = _with_slices(materialize(df), value)
    slice_running_total = F.sum(weight).over(
        Window.partitionBy(*_SLICE_KEYS, *by).orderBy(value)
    )
    running_total = F.when(
        _is_between_boundaries(), F.col("_group_before") + F.col("_in_slice")
    )
    partial_sums = _repartition_slices(sliced).withColumn(
        "_in_slice", slice_running_total
    )
    return _join_slice_totals(
        partial_sums, _slice_totals(sliced, F.col(weight), {"group": by})
    ).select(
        *df.columns,
        running_total.otherwise(F.col("_group_through")).alias("running_total"),
    )


def _with_slices(df: DataFrame, value: str) -> DataFrame:
    """Add ``_slice``, which is odd for boundary values and even for the ranges around them.

    ``_spread`` is a slice's partition count: one for a range, or one per time a boundary was
    selected. Boundaries are approximate, which affects slice balance but not correctness.
    """
    num_ranges = min(
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        _MAX_BOUNDARIES,
    )
    # Adding zero normalises -0.0 to 0.0, since the two rank as equal.
    keyed = df.withColumn("_key", F.col(value).cast("double") + 0.0)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundary_counts = Counter(
        keyed.approxQuantile("_key", probabilities, 0.25 / num_ranges) or [0.0]
    )
    splits, partition_counts = [-math.inf], [1]
    for boundary in sorted(boundary_counts):
        next_float = math.nextafter(boundary, math.inf)
        if boundary > splits[-1]:
            splits += [boundary, next_float + 0.0]
            partition_counts += [
                min(boundary_counts[boundary], get_shuffle_partitions(df.sparkSession)),
                1,
            ]
    if splits[-1] < math.inf:
        splits.append(math.inf)
    return (
        Bucketizer(splits=splits, inputCol="_key", outputCol="_slice")
        .transform(keyed)
        .withColumn("_slice", F.col("_slice").cast("int"))
        .withColumn(
            "_spread",
            F.get(F.from_json(F.lit(str(partition_counts)), "array<int>"), "_slice"),
        )
        .drop("_key")
    )


def _repartition_slices(sliced: DataFrame) -> DataFrame:
    """Shuffle each slice to its ``_task`` partitions, spreading null values over all partitions."""
    input_partition = F.spark_partition_id()
    return _repartition_by_task(
        sliced, F.coalesce(input_partition % F.col("_spread"), input_partition)
    )


def _repartition_by_task(sliced: DataFrame, salt: Column) -> DataFrame:
    num_partitions = get_shuffle_partitions(sliced.sparkSession)
    base_partition = F.coalesce(F.shiftright("_slice", 1), F.lit(0))
    return sliced.withColumn(
        "_task", (base_partition + salt) % num_partitions
    ).repartitionById(num_partitions, "_task")


def _join_slice_totals(partitioned: DataFrame, totals: Lookup) -> DataFrame:
    """Join the rows to their slice totals without reshuffling the rows."""
    if totals.is_broadcast:
        return totals.attach_to(partitioned.drop("_spread"), "left")
    replicated = totals.facts.withColumn(
        "_nth", F.explode(F.sequence(F.lit(0), F.col("_spread") - 1))
    )
    partitioned_totals = (
        _repartition_by_task(replicated, F.col("_nth"))
        .withColumnRenamed("_task", "_target")
        .hint("merge")
    )
    same_partition = F.col("_task") == F.col("_target")
    return join_on(
        partitioned.drop("_spread"),
        partitioned_totals,
        totals.keys,
        "left",
        same_partition,
    )


def _is_between_boundaries() -> Column:
    return F.col("_slice") % 2 == 0


def _slice_totals(
    sliced: DataFrame, weight: Column, rankings: Mapping[str, Sequence[str]]
) -> Lookup:
    """For each ranking, sum the group's weight before each slice, including it, and overall."""
    keys = [*dict.fromkeys(key for by in rankings.values() for key in by), "_slice"]
    totals = {}
    for name, by in rankings.items():
        group_window = Window.partitionBy(*by)
        cumulative_window = group_window.orderBy("_slice")
        preceding_window = cumulative_window.rangeBetween(Window.unboundedPreceding, -1)
        totals[f"_{name}_before"] = F.coalesce(
            F.sum("_weight").over(preceding_window), F.lit(0)
        )
        totals[f"_{name}_through"] = F.sum("_weight").over(cumulative_window)
        totals[f"{name}_count"] = F.sum("_weight").over(group_window)
    slice_weights = sliced.groupBy(*keys, "_spread").agg(F.sum(weight).alias("_weight"))
    return Lookup(
        slice_weights.dropna(subset="_slice").withColumns(totals).drop("_weight"), keys
    )
