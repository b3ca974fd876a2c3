"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.llm.anchors import find_spanning_edges
from costward.llm.components import connected_components
from costward.llm.frames import (
    join_document_results,
    with_passthrough_columns,
    with_text_columns,
    with_text_key,
)
from costward.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Bit counts use 16-bit integers, so cap the shingles per batch to avoid overflow.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the strict bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. Text shorter than a shingle forms one shingle, and text with no words returns zero.
    """
    words = text.lower().split()
    shifted = [
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Fingerprints are deduplicated before comparison.

    Null, empty and blank texts have fingerprint zero and are grouped normally. Each row is
    fingerprinted from its own text, even with duplicate rows or ids. Rows with a null id are also
    grouped; ``component_id`` is null if every id in the group is null. Other columns are ignored.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    groups = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    joined_df = members.join(materialize_as_table(groups), "root")
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    A row with the smallest ``doc_id`` is kept, with nulls ordered last.
    """

    def keep_first(df: DataFrame) -> DataFrame:
        id_nulls_last = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
        keyed_df = df.withColumn("own_id", F.col("doc_id")).withColumn(
            "doc_id", id_nulls_last
        )
        members = _assign_duplicate_groups(keyed_df, shingle_words, max_distance)
        versions = members.groupBy("root", "doc_id", "text_key").count()
        first = F.min(F.struct("doc_id", "text_key", "count")).alias("first")
        canonical_df = materialize_as_table(
            versions.groupBy("root").agg(first).select("first.*")
        )
        joined_df = join_document_results(keyed_df, canonical_df)
        # Limit the second shuffle to rows that occur more than once in the input.
        deduplicated_df = joined_df.filter("count > 1").dropDuplicates(
            ["doc_id", "text"]
        )
        result_df = joined_df.filter("count = 1").unionByName(deduplicated_df)
        return result_df.withColumn("doc_id", F.col("own_id")).select(*df.columns)

    return with_passthrough_columns(docs, ["doc_id", "text"], keep_first)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``fingerprint`` and group ``root`` fingerprint."""

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    hashed_df = with_text_columns(
        docs.select("doc_id", "text"), hash_batch, "fingerprint bigint"
    )
    fingerprints_df = materialize_as_table(with_text_key(hashed_df).drop("text"))
    edges = find_spanning_edges(
        fingerprints_df.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = fingerprints_df.join(roots, "fingerprint", "left")
    return materialize_as_table(
        members.withColumn("root", F.coalesce("root", "fingerprint"))
    )
