"""Maintenance of the processed table: revision upserts, deduplication and compaction.

These jobs stage their output and then swap it in, so an interrupted run loses no data. They are
also idempotent.
"""

import dataclasses
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.operators.cleaning import clean_for_load, flag_above, normalize
from costward.operators.joins import Lookup
from costward.operators.revisions import REVISION_KEY, REVISION_ORDER, latest_revisions
from costward.schema import OUTLIER, PAYMENT, PROCESSED_TYPES, STATE, YEAR
from costward.sources.dataset import (
    PROVIDER_RAW,
    PROVIDER_REVISIONS,
    read_providers,
    read_table,
)
from costward.sources.tables import ParquetTable
from costward.workspace import scratch_folder, clone_session, create_local_df

TARGET_FILE_BYTES = 128 * 2**20
_PROVENANCE_TYPES = {"revision_id": "bigint", "revised_at": "timestamp"}
# Concurrent writers let a task keep one file open for each of its few states, avoiding a sort and
# any spill.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def revisable_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a processed table that also stores each row's year and source revision, if any."""
    return ParquetTable(
        spark, path, {YEAR: "int", **PROCESSED_TYPES, **_PROVENANCE_TYPES}, [STATE]
    )


def load_revisable(table: ParquetTable, raw: DataFrame) -> None:
    """Clean a raw batch and append it to a :func:`revisable_table`."""
    null_provenance = {
        name: F.lit(None).cast(dtype) for name, dtype in _PROVENANCE_TYPES.items()
    }
    table.append(clean_for_load(raw, keep=[YEAR]).withColumns(null_provenance))


def merge_revisions(table: ParquetTable, revisions: DataFrame) -> None:
    """Upsert the latest revision of each provider and year, replacing all rows for that key.

    A revision that is no newer than the stored one is skipped, so merges are idempotent and
    order-independent. Only the state partitions that lose or gain a row are rewritten.
    """
    session = clone_session(table.spark, _UNSORTED_WRITE_CONF)
    target = dataclasses.replace(table, spark=session, rebalance=False)
    stored = target.read()
    version = F.struct(*REVISION_ORDER)
    stored_versions = stored.filter("revision_id IS NOT NULL").select(
        *REVISION_KEY, version.alias("merged")
    )
    new_revisions = (
        latest_revisions(revisions)
        .join(stored_versions, list(REVISION_KEY), "left")
        .filter(F.col("merged").isNull() | (version > F.col("merged")))
    )
    updates = Lookup(
        clean_for_load(new_revisions, keep=[YEAR, *_PROVENANCE_TYPES]), REVISION_KEY
    )
    if updates.is_empty:
        return
    matched_states = updates.attach_to(
        stored.select(*REVISION_KEY, STATE), "left_semi"
    ).select(STATE)
    affected_states = _collect_distinct_states(
        matched_states.union(updates.facts.select(STATE))
    )
    unshuffled, shuffled = updates.unmatched(
        stored.filter(_is_in_states(affected_states))
    )
    # Unshuffled rows are still clustered by state, so only the rest need rebalancing.
    rebalanced = shuffled.unionByName(updates.facts).hint("rebalance", STATE)
    target.replace_partitions(unshuffled.unionByName(rebalanced), affected_states)


def deduplicate_table(table: ParquetTable) -> None:
    """Rewrite ``table`` without duplicate rows, which undoes a load that ran twice."""
    table.replace(table.read().distinct())


def get_state_file_stats(table: ParquetTable) -> DataFrame:
    """Return each state's number of ``files`` and total ``bytes`` without reading data columns."""
    files = (
        table.read()
        .select(STATE, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(STATE).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_state_partitions(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[str | None]:
    """Compact each state partition into the fewest files needed at ``target_bytes`` per file.

    Partitions already at or below that file count are skipped. Returns the compacted states.
    """
    plan_rows, num_tasks = [], 0
    for state, num_files, size_bytes in get_state_file_stats(table).collect():
        if (num_target_files := math.ceil(size_bytes / target_bytes)) < num_files:
            plan_rows.append((state, num_tasks, num_target_files))
            num_tasks += num_target_files
    if states := [state for state, _, _ in plan_rows]:
        plan = create_local_df(
            table.spark, plan_rows, f"{STATE} string, _first int, _files int"
        )
        row_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        df = table.read().filter(_is_in_states(states)).withColumn("_draw", row_hash)
        # Each task writes one file.
        partition_id = F.col("_first") + F.pmod("_draw", "_files")
        repartitioned = (
            Lookup(plan, [STATE]).attach_to(df).repartitionById(num_tasks, partition_id)
        )
        dataclasses.replace(table, rebalance=False).replace_partitions(
            repartitioned, states
        )
    return states


def revision_impact(providers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare each state's rows, payments and outliers before and after applying ``revisions``."""
    columns = [STATE, PAYMENT, OUTLIER]
    projected = revisions.select(
        *REVISION_KEY, "revised_at", "revision_id", STATE, PAYMENT
    )
    latest = flag_above(normalize(latest_revisions(projected)))
    updates = Lookup(
        latest.select(*REVISION_KEY, F.struct(*columns).alias("new")), REVISION_KEY
    )

    # Tag each row with before/after flags so that the provider table is scanned only once.
    is_unrevised = F.col("new").isNull().alias("after")
    existing = updates.attach_to(providers.select(*REVISION_KEY, *columns), "left")
    tagged = existing.select(
        *columns, F.lit(True).alias("before"), is_unrevised
    ).unionByName(
        updates.facts.select(
            "new.*", F.lit(False).alias("before"), F.lit(True).alias("after")
        )
    )
    snapshots = {name: F.col(name) for name in ("before", "after")}
    return tagged.groupBy(STATE).agg(
        *(F.count_if(mask).alias(f"rows_{name}") for name, mask in snapshots.items()),
        *(
            MoneySum.of(F.when(mask, F.col(PAYMENT)))
            .rounded_total()
            .alias(f"payment_{name}")
            for name, mask in snapshots.items()
        ),
        *(
            F.count_if(mask & F.col(OUTLIER)).alias(f"outliers_{name}")
            for name, mask in snapshots.items()
        ),
    )


def provider_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw provider table, merge the revisions into it and return the stored rows."""
    table = revisable_table(spark, scratch_folder(spark, "upsert"))
    load_revisable(table, read_table(spark, data_dir, PROVIDER_RAW))
    merge_revisions(table, read_table(spark, data_dir, PROVIDER_REVISIONS))
    return table.read().drop("revised_at")


def revision_impact_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of pending revisions on each state, without applying them."""
    revisions = read_table(spark, data_dir, PROVIDER_REVISIONS)
    return revision_impact(read_providers(spark, data_dir), revisions)


def _collect_distinct_states(df: DataFrame) -> list[str | None]:
    """Collect the distinct states to the driver. There is only one per table partition."""
    return [row[STATE] for row in df.select(STATE).distinct().collect()]


def _is_in_states(states: list[str | None]) -> Column:
    return F.col(STATE).isin(states) | (F.col(STATE).isNull() & F.lit(None in states))
