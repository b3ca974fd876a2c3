"""Keyed tables updated by appending, so write cost scales with batch size, not table size."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.sources.tables import ParquetTable, parse_partition_value
from costward.storage import Storage
from costward.workspace import materialize

_SIZE = "changes"


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table whose increments are reduced to one row per key by ``combine``.

    ``combine`` must give the same result on partially combined input. Each increment is a
    partition named after the number of changes it represents. A new increment is compacted with
    those less than twice its size, so the increment count and rewrites per row stay logarithmic.
    Rows are sorted by ``sort_by``, which lets filters on that column skip old data.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    combine: Callable[[DataFrame], DataFrame]
    sort_by: str | None = None

    def read(self) -> DataFrame:
        return self.combine(self._increments.read().drop(_SIZE)).select(*self.types)

    def has_applied(self, change_id: str) -> bool:
        return self._increments.publisher.has_applied(change_id)

    def applied_changes(self) -> list[str]:
        return self._increments.publisher.applied_changes()

    def add(self, changes_df: DataFrame, change_id: str) -> None:
        """Write ``changes_df`` as an increment, unless ``change_id`` has already been applied."""
        if self.has_applied(change_id):
            return
        increment_df = materialize(self.combine(changes_df.select(*self.types)))
        size, sizes_to_compact = increment_df.count(), []
        dir_names = Storage(self.spark, self.path).names(self.path)
        for existing_size in sorted(
            int(parse_partition_value(name)) for name in dir_names if "=" in name
        ):
            if existing_size < 2 * size:
                sizes_to_compact.append(existing_size)
                size += existing_size
        if sizes_to_compact:
            existing_df = (
                self._increments.read()
                .filter(F.col(_SIZE).isin(sizes_to_compact))
                .drop(_SIZE)
            )
            increment_df = self.combine(existing_df.unionByName(increment_df))
        partition_df = increment_df.withColumn(_SIZE, F.lit(size).cast("bigint"))
        output_df = partition_df.sort(self.sort_by) if self.sort_by else partition_df
        self._increments.replace_partitions(output_df, sizes_to_compact, change_id)

    @property
    def _increments(self) -> ParquetTable:
        types = {**self.types, _SIZE: "bigint"}
        return ParquetTable(self.spark, self.path, types, [_SIZE], rebalance=False)
