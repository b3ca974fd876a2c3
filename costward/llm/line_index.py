"""Inverted index of line keys, with exact reference counts and sharded cuckoo prefilters."""

import dataclasses
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.llm.arrays import flatten_bytes, iter_sorted_groups
from costward.llm.cuckoo import CuckooFilter
from costward.storage import Storage
from costward.workspace import (
    materialize_as_table,
    ship_package,
    get_shuffle_partitions,
    create_local_df,
)

KEYS_PER_SHARD = 500_000
# Filters are sized to this multiple of their entry count and rebuilt when that capacity runs out.
CAPACITY_FACTOR = 2
_TABLES = ("references", "counts", "filters")
_FILTER_COLUMNS = "shard bigint, slots binary"
_SUMMARY = "summary.json"


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of (``key``, ``doc_id``) references. Updates return a new index.

    ``references`` and ``counts`` (``n_docs`` and the smallest id, ``owner``, per key) are exact,
    append-only tables versioned by ``generation``. ``filters`` stores one entry for a key found in
    one document and two for a key found in several. Keys rejected by the filters skip the join to
    the exact tables, and the remaining candidates are verified against those tables.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    room: int
    generation: int = 0

    @classmethod
    def build(cls, references: DataFrame) -> "LineIndex":
        """Index the output of :func:`costward.llm.line_dedup.line_keys`, ignoring duplicates."""
        spark = references.sparkSession
        reference_log = _build_reference_log(references, is_present=True, generation=0)
        n_references = reference_log.count()
        n_shards = max(
            get_shuffle_partitions(spark), math.ceil(n_references / KEYS_PER_SHARD)
        )
        counts = materialize_as_table(_count_documents(reference_log, generation=0))
        changes = counts.withColumn("change", _filter_entry_count("n_docs"))
        filters = _update_filters(
            create_local_df(spark, [], _FILTER_COLUMNS), changes, n_shards
        )
        return cls(
            reference_log,
            counts,
            filters,
            n_shards,
            room=(CAPACITY_FACTOR - 1) * n_references,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        summary = json.loads(Storage(spark, path).read_text(f"{path}/{_SUMMARY}"))
        return cls(
            *(spark.read.parquet(f"{path}/{table}") for table in _TABLES), **summary
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it persists after the application exits."""
        for table in _TABLES:
            getattr(self, table).write.parquet(f"{path}/{table}")
        summary = {
            "n_shards": self.n_shards,
            "room": self.room,
            "generation": self.generation,
        }
        storage = Storage(self.filters.sparkSession, path)
        storage.write_text(f"{path}/{_SUMMARY}", json.dumps(summary))

    def insert(self, references: DataFrame) -> "LineIndex":
        """Insert rows from ``line_keys``. Reinserting a document leaves the counts unchanged."""
        return self._change(references, is_present=True)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete the ``doc_id`` values in ``docs``, as if they had never been inserted."""
        to_delete = self.references.join(docs.select("doc_id"), "doc_id", "left_semi")
        return self._change(to_delete, is_present=False)

    def shared_keys(self, keys: DataFrame) -> DataFrame:
        """Return ``key``, ``n_docs`` and ``owner`` for the given keys found in multiple documents."""
        return self._current_counts(self._probe(keys, entries=2)).filter("n_docs > 1")

    def _change(self, references: DataFrame, is_present: bool) -> "LineIndex":
        generation = self.generation + 1
        updates = _build_reference_log(references, is_present, generation)
        free_capacity = self.room - updates.count()
        references = self.references.unionByName(updates)
        if free_capacity < 0:
            return self.build(_get_latest_references(references).filter("is_present"))
        candidate_keys = materialize_as_table(self._probe(updates, entries=1))
        history = self.references.join(candidate_keys, "key", "left_semi").unionByName(
            updates
        )
        old_counts = self._current_counts(candidate_keys).select(
            "key", F.col("n_docs").alias("n_before")
        )
        new_counts = _count_documents(_get_latest_references(history), generation).join(
            old_counts, "key", "left"
        )
        delta = _filter_entry_count("n_docs") - _filter_entry_count("n_before")
        changes = materialize_as_table(new_counts.withColumn("change", delta))
        return dataclasses.replace(
            self,
            references=references,
            counts=self.counts.unionByName(changes.select(*self.counts.columns)),
            filters=_update_filters(
                self.filters, changes.filter("change != 0"), self.n_shards
            ),
            room=free_capacity,
            generation=generation,
        )

    def _current_counts(self, keys: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "generation").alias(name) for name in ("n_docs", "owner")
        ]
        return (
            self.counts.join(keys, "key", "left_semi")
            .groupBy("key")
            .agg(*latest_values)
        )

    def _probe(self, keys: DataFrame, entries: int) -> DataFrame:
        """Return the distinct keys with at least ``entries`` matches in their shard's filter."""

        def filter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, shard_batches in iter_sorted_groups(batches, "shard"):
                cuckoo = CuckooFilter.with_room_for(0)
                for batch in shard_batches:
                    if batch["slots"][0].is_valid:
                        cuckoo = CuckooFilter.from_bytes(batch["slots"][0].as_py())
                        batch = batch[1:]
                    yield batch.select(["key"]).filter(
                        cuckoo.count(_key_hashes(batch["key"])) >= entries
                    )

        ship_package(keys.sparkSession)
        probe_keys = (
            keys.select("key").distinct().withColumn("shard", _shard_id(self.n_shards))
        )
        # Each filter row has a null key, so it sorts before the probe keys in its shard.
        combined = probe_keys.unionByName(
            self.filters, allowMissingColumns=True
        ).repartition("shard")
        sorted_rows = combined.sortWithinPartitions("shard", F.col("key").isNotNull())
        return sorted_rows.mapInArrow(filter_keys, "key binary")


def _build_reference_log(
    references: DataFrame, is_present: bool, generation: int
) -> DataFrame:
    metadata_cols = {"is_present": F.lit(is_present), "generation": F.lit(generation)}
    return materialize_as_table(
        references.select("key", "doc_id").distinct().withColumns(metadata_cols)
    )


def _get_latest_references(references: DataFrame) -> DataFrame:
    latest_state = F.max_by("is_present", "generation").alias("is_present")
    return references.groupBy("key", "doc_id").agg(latest_state)


def _count_documents(references: DataFrame, generation: int) -> DataFrame:
    return references.groupBy("key").agg(
        F.count_if("is_present").alias("n_docs"),
        F.min(F.when(F.col("is_present"), F.col("doc_id"))).alias("owner"),
        F.lit(generation).alias("generation"),
    )


def _filter_entry_count(count_col: str) -> Column:
    return F.least(F.coalesce(count_col, F.lit(0)), F.lit(2))


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(n_shards))


def _key_hashes(keys: pa.Array) -> np.ndarray:
    """Return the first 8 bytes of each 16-byte key as a 64-bit hash."""
    return flatten_bytes(keys)[0].view("<u8")[::2]


def _update_filters(filters: DataFrame, changes: DataFrame, n_shards: int) -> DataFrame:
    """Insert or delete filter entries for each ``key`` according to its signed ``change``."""

    def update_shard(
        shard: tuple, stored_filter: pa.Table, updates: pa.Table
    ) -> pa.Table:
        hashes = _key_hashes(updates["key"].combine_chunks())
        deltas = updates["change"].to_numpy()
        to_insert = hashes.repeat(deltas.clip(min=0))
        to_delete = hashes.repeat((-deltas).clip(min=0))
        if len(stored_filter):
            cuckoo = CuckooFilter.from_bytes(stored_filter["slots"][0].as_py())
        else:
            cuckoo = CuckooFilter.with_room_for(CAPACITY_FACTOR * len(to_insert))
        cuckoo.delete(to_delete)
        cuckoo.insert(to_insert)
        return pa.table({"shard": [shard[0].as_py()], "slots": [cuckoo.to_bytes()]})

    ship_package(filters.sparkSession)
    updates = changes.select(
        _shard_id(n_shards).alias("shard"), "key", "change"
    ).groupBy("shard")
    shards = filters.groupBy("shard").cogroup(updates)
    return materialize_as_table(shards.applyInArrow(update_shard, _FILTER_COLUMNS))
