"""Pack tokenized documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned from a length histogram, whose
size is bounded by the sequence length. Spark then ranks the pieces of each length, and the rank
determines the placement. This packs the corpus globally and avoids per-task fragmentation.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costward.llm.frames import with_passthrough_columns, with_text_columns
from costward.llm.tokenizing import DocumentEncoder, token_count
from costward.workspace import (
    materialize_as_table,
    get_shuffle_partitions,
    create_local_df,
)

SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit).
    Null or empty text yields only the EOS token. Each row is a separate document, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, eos_id)

    def split_batch(texts: pa.Array) -> list[list]:
        ids, offsets = encoder.encode(texts)
        pieces = []
        for doc_start, doc_end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            ends = range(doc_end, doc_start, -capacity)[::-1]
            bounds = zip([doc_start, *ends], ends)
            pieces.append(
                [(start - doc_start, ids[start:end].tobytes()) for start, end in bounds]
            )
        return [pieces]

    schema = "pieces array<struct<start bigint, ids binary>>"
    pieces_df = with_text_columns(docs.select("doc_id", "text"), split_batch, schema)
    length = token_count("cut.ids")
    exploded_df = pieces_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "cut")
    )
    return exploded_df.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously. Every row, including duplicates, is
    assigned once; placement among rows of equal length depends on input partitioning and order.
    Raises if a length is null or outside 1 to ``capacity``. Other columns are shuffled once.
    """
    return with_passthrough_columns(
        pieces, ["length"], lambda df: _assign_pieces_to_sequences(df, capacity)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Bin-pack a length histogram, yielding each pattern and the number of sequences that use it.

    Each sequence is filled greedily with the longest piece that fits. If space remains, its
    shortest piece is replaced with the best-fitting pair of unpacked pieces, provided that leaves
    less unused space. The pattern is reused until too few pieces of one of its lengths remain.
    """
    inventory = _PieceInventory(counts)
    while inventory.lengths:
        selected, free_space, evicted = [], capacity, None
        while length := inventory.longest_within(free_space):
            inventory.change(length, -1)
            selected.append(length)
            free_space -= length
        if free_space and len(selected) > 1:
            pair = inventory.best_pair(free_space + selected[-1])
            if sum(pair) > selected[-1]:
                inventory.change(evicted := selected.pop(), 1)
                for length in pair:
                    inventory.change(length, -1)
                selected += pair
        pattern = Counter(selected)
        available = {
            length: inventory.counts[length] - (length == evicted) for length in pattern
        }
        repeats = min(available[length] // needed for length, needed in pattern.items())
        for length, needed in pattern.items():
            inventory.change(length, -needed * repeats)
        yield pattern, 1 + repeats


class _PieceInventory:
    """Counts of unpacked pieces by length, with the available lengths in ascending order."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        previous_count = self.counts[length]
        self.counts[length] += delta
        if delta and not previous_count:
            bisect.insort(self.lengths, length)
        elif delta and not self.counts[length]:
            del self.lengths[bisect.bisect_left(self.lengths, length)]

    def longest_within(self, free_space: int) -> int | None:
        index = bisect.bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else None

    def best_pair(self, free_space: int) -> list[int]:
        """Return the two lengths with the largest sum within ``free_space``, or an empty list."""
        best: list[int] = []
        low = 0
        high = bisect.bisect_right(self.lengths, free_space) - 1
        while low <= high:
            pair = [self.lengths[high], self.lengths[low]]
            if sum(pair) > free_space:
                high -= 1
                continue
            if sum(pair) >= sum(best) and (low < high or self.counts[pair[0]] > 1):
                best = pair
            low += 1
        return best


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each piece length in each packing pattern."""
    assigned_counts: Counter = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(counts, capacity):
        offset = 0
        for length, per_sequence in pattern.items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * repeats
            yield length, first_rank, assigned_counts[
                length
            ], per_sequence, sequence_id, offset
            offset += length * per_sequence
        sequence_id += repeats


def _assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    spark = pieces.sparkSession
    # Salt the window key with "lane" so the most common length is not ranked in a single task.
    salt = F.pmod(F.xxhash64("row_id"), F.lit(get_shuffle_partitions(spark)))
    indexed_df = pieces.withColumn("row_id", F.monotonically_increasing_id())
    salted_df = materialize_as_table(indexed_df.withColumn("lane", salt))
    counts = dict(salted_df.groupBy("length").count().take(capacity + 1))
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length of 1 to {capacity}")
    slots = create_local_df(spark, list(_plan_slots(counts, capacity)), _SLOT_COLUMNS)

    salted_key = ["length", "lane"]
    local_rank = (
        F.row_number().over(Window.partitionBy(*salted_key).orderBy("row_id")) - 1
    )
    ranked_df = (
        salted_df.withColumn("in_lane", local_rank)
        .join(_slots_by_lane(salted_df, slots), salted_key)
        .withColumn("rank", F.col("lane_start") + F.col("in_lane"))
    )
    slot = F.filter("slots", lambda slot: F.col("rank") < slot.end_rank)[0]
    sequence_id = "slot.first_sequence + (rank - slot.first_rank) div slot.per_sequence"
    offset = "slot.first_offset + (rank - slot.first_rank) % slot.per_sequence * length"
    return ranked_df.withColumn("slot", slot).select(
        *pieces.columns,
        F.expr(sequence_id).alias("sequence_id"),
        F.expr(offset).alias("offset"),
    )


def _slots_by_lane(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the starting rank and overlapping slots for each length and lane (salt bucket)."""
    lane_end = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    lanes = pieces.groupBy("length", "lane").count().withColumn("lane_end", lane_end)
    lanes = lanes.withColumn("lane_start", F.col("lane_end") - F.col("count"))
    sorted_slots = F.sort_array(F.collect_list(F.struct(*slots.drop("length").columns)))
    overlapping = F.filter(
        "slots",
        lambda slot: (slot.first_rank < F.col("lane_end"))
        & (slot.end_rank > F.col("lane_start")),
    )
    joined_df = lanes.join(
        slots.groupBy("length").agg(sorted_slots.alias("slots")), "length"
    )
    return joined_df.select("length", "lane", "lane_start", overlapping.alias("slots"))
