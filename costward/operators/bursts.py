"""Sessionise file arrivals into bursts separated by inactivity gaps.

Timestamps are bucketed into slots as long as the gap. Arrivals in the same slot always belong to
the same burst, so only the slots need sorting, and a delivery has at most 48 slots per day
regardless of its file count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.operators.joins import Lookup
from costward.workspace import materialize

# A gap of exactly this length does not start a new burst.
GAP_SECONDS = 1800
_GAP_MICROS = GAP_SECONDS * 1_000_000


def time_slot(timestamp_col: str) -> Column:
    """Return the index of the slot that contains the timestamp."""
    micros = F.unix_micros(timestamp_col)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(_GAP_MICROS)), F.lit(_GAP_MICROS)
    )


def aggregate_file_activity(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate records with ``object_key`` and ``sent_at`` to one row per file and slot."""
    return records.groupBy(*by, time_slot("sent_at").alias("slot"), "object_key").agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("record_count"),
    )


def bursts(seen: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per burst from any number of :func:`aggregate_file_activity` batches."""
    slot_window = Window.partitionBy(*by).orderBy("slot")
    gap = F.unix_micros("first_sent_at") - F.unix_micros(
        F.lag("last_sent_at").over(slot_window)
    )
    slots = (
        seen.groupBy(*by, "slot")
        .agg(*_time_range_aggregates())
        .withColumn("after_gap", gap > _GAP_MICROS)
        .select(*by, "slot", F.count_if("after_gap").over(slot_window).alias("burst"))
    )
    return (
        Lookup(slots, [*by, "slot"])
        .attach_to(seen)
        .groupBy(*by, "burst")
        .agg(
            *_time_range_aggregates(),
            F.sum("record_count").alias("record_count"),
            F.count_distinct("object_key").alias("file_count"),
        )
        .drop("burst")
    )


def burst_changes(
    new_activity: DataFrame,
    seen: DataFrame,
    stored_bursts: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Return the burst changelog for ``new_activity``: ``change`` is -1 to retract, +1 to insert.

    ``seen`` holds all file activity, including the new rows, and ``stored_bursts`` holds the
    existing bursts with their ``last_slot``. Only bursts overlapping or adjacent to a new slot can
    change, so only their activity is read.
    """
    slot_ranges = new_activity.groupBy(*by).agg(
        F.min("slot").alias("since"), F.max("slot").alias("until")
    )
    range_lookup = Lookup(slot_ranges, by)
    recent_bursts = stored_bursts.filter(
        F.col("last_slot") >= _get_scan_lower_bound(range_lookup) - 1
    )
    candidates = range_lookup.attach_to(recent_bursts).withColumn(
        "first_slot", time_slot("first_sent_at")
    )
    affected = materialize(
        candidates.filter("last_slot >= since - 1 AND first_slot <= until + 1")
    )

    grouped_ranges = (
        affected.select(*by, "first_slot", "last_slot")
        .union(range_lookup.facts)
        .groupBy(*by)
    )
    expanded_lookup = Lookup(
        grouped_ranges.agg(F.min("first_slot"), F.max("last_slot")).toDF(
            *slot_ranges.columns
        ),
        by,
    )
    history = expanded_lookup.attach_to(
        seen.filter(F.col("slot") >= _get_scan_lower_bound(expanded_lookup))
    )
    recomputed = bursts(history.filter("slot BETWEEN since AND until"), by)
    retractions = affected.select(*recomputed.columns).withColumn("change", F.lit(-1))
    changes = recomputed.withColumn("change", F.lit(1)).union(retractions)
    return changes.withColumn("last_slot", time_slot("last_sent_at"))


def _get_scan_lower_bound(reach: Lookup) -> int:
    """Return the earliest slot as a constant to enable predicate pushdown and file skipping."""
    return reach.facts.agg(F.min("since")).first()[0] or 0


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    ]
