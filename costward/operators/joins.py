"""Null-safe joins with handling for skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from costward.workspace import materialize, get_shuffle_partitions

# Maximum size of a broadcast lookup table, in uncompressed bytes.
BROADCAST_BYTES = 32 * 2**20
# Minimum support (fraction of rows) accepted by Spark's frequent-items sketch.
_MIN_HOT_KEY_SHARE = 1e-4
# The Bloom filter sets a few bits per key in one 64-bit word. Its false positive rate is under 1%,
# but rises once the filter reaches the size cap that keeps it broadcastable.
_FILTER_BITS_PER_KEY = 4
_FILTER_KEYS_PER_WORD = 4
_MOST_FILTER_WORDS = 2**20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Perform a null-safe inner or left-sided join, keeping one copy of the join keys.

    Matches must also satisfy any extra ``conditions``. Intended for inputs with one row per key.
    Use :class:`Lookup` when ``left`` has duplicate keys.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*aliases.values())


class Lookup:
    """A lookup table that is computed once and joined to tables whose keys may be skewed.

    The lookup table is materialised and its size measured. If it fits in ``BROADCAST_BYTES`` it is
    broadcast, and the large table is not shuffled. Otherwise both sides are shuffled, with hot keys
    salted across partitions. Semi and anti joins then shuffle only the rows that pass a Bloom
    filter on the keys, since the rest cannot match.

    ``prune_by`` lists keys by which the large table is sorted in storage. Their min/max range in
    the lookup table is pushed down to the large table's scan, so that whole files can be skipped.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], prune_by: Sequence[str] = ()
    ):
        if not keys:
            raise ValueError("A lookup needs at least one key")
        self.keys = list(keys)
        self.facts = materialize(lookup_df)
        key_ranges = [F.struct(F.min(key), F.max(key)) for key in prune_by]
        stats = self.facts.agg(F.count("*"), F.sum(_row_bytes(lookup_df)), *key_ranges)
        row_count, total_bytes, *bounds = stats.first()
        self.size_in_bytes = total_bytes or 0
        self._bounds = dict(zip(prune_by, bounds))
        self._filter_words = min(
            row_count // _FILTER_KEYS_PER_WORD + 1, _MOST_FILTER_WORDS
        )

    @property
    def is_empty(self) -> bool:
        return self.size_in_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        return self.size_in_bytes <= BROADCAST_BYTES

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how in ("inner", "left_semi"):
            for key, (lower_bound, upper_bound) in self._bounds.items():
                df = df.filter(
                    F.col(key).between(lower_bound, upper_bound) | F.col(key).isNull()
                )
        if self.is_broadcast:
            return join_on(df, F.broadcast(self.facts), self.keys, how)
        if how == "left_anti":
            unshuffled, shuffled = self.unmatched(df)
            return unshuffled.unionByName(shuffled)
        if how == "left_semi":
            df, _ = self._screen(df)
        return self._salted_join(df, how)

    def unmatched(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with no match in the lookup table as an (unshuffled, shuffled) pair.

        ``df`` may be evaluated twice, so it must be deterministic.
        """
        if self.is_broadcast:
            return self.attach_to(df, "left_anti"), df.limit(0)
        candidates, non_matches = self._screen(df)
        return non_matches, self._salted_join(candidates, "left_anti")

    @property
    def _key_hash(self) -> Column:
        key_types = self.facts.select(*self.keys).dtypes
        return F.xxhash64(*(F.col(key).try_cast(dtype) for key, dtype in key_types))

    def _filter_place(self) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and its bit mask within that word."""
        remaining_hash = self._key_hash
        mask = F.lit(0).cast("bigint")
        for _ in range(_FILTER_BITS_PER_KEY):
            bit_index = remaining_hash.bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            )
            remaining_hash = F.shiftrightunsigned(remaining_hash, 6)
        return remaining_hash % self._filter_words, mask

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._filter_place()
        words = self.facts.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return materialize(words)

    def _screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Bloom-filter ``df`` into possible matches and definite non-matches, without a shuffle."""
        word_index, mask = self._filter_place()
        probed = df.join(
            F.broadcast(self._filter), word_index == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates = probed.filter(might_match)
        non_matches = probed.filter(~might_match)
        return candidates.drop("_word", "_bits"), non_matches.drop("_word", "_bits")

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        key_hash = self._key_hash
        min_support = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
        hot_hashes = (
            df.select(key_hash.alias("key")).freqItems(["key"], min_support).first()[0]
        )
        is_hot = key_hash.isin(hot_hashes)
        base_partition = F.pmod(key_hash, F.lit(num_partitions)).cast("int")
        # Salting by input partition also splits identical rows and is stable across task retries.
        salted_partition = F.when(
            is_hot, (base_partition + F.spark_partition_id()) % num_partitions
        ).otherwise(base_partition)
        replica_partitions = F.when(
            is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
        ).otherwise(F.array(base_partition))
        salted = df.withColumn("_task", salted_partition)
        replicated = self.facts.withColumn("_copy", F.explode(replica_partitions))
        # Spark pushes semi and anti joins below a repartition, which would reshuffle the result.
        if how not in ("left_semi", "left_anti"):
            salted = salted.repartitionById(num_partitions, "_task")
            replicated = replicated.repartitionById(num_partitions, "_copy")
        same_partition = F.col("_task") == F.col("_copy")
        joined = join_on(
            salted, replicated.hint("merge"), self.keys, how, same_partition
        )
        return joined.drop("_task", "_copy")


def _row_bytes(df: DataFrame) -> Column:
    """Estimate row size in bytes: one word per field and one per row, plus variable-width data."""
    size = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, TimestampType)):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
