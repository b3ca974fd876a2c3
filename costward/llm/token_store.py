"""Read a token store: sharded raw token ids with a perfect hash index on the document key.

A store is a directory written by :func:`costward.llm.token_writer.write_token_store`, containing:

- ``tokens/*.bin``: raw little-endian token ids, 16-bit if the vocabulary fits, otherwise 32-bit;
- ``index/*.mph``: one file per index partition, with the pilots of a minimal perfect hash function
  and then one ``RECORD`` per slot. Keys are not stored; unknown keys fail the fingerprint check;
- ``documents/``: document metadata in Parquet, used to enumerate the keys;
- ``manifest.json``, written last: the ordered shards and the index partitions. Files it does not
  list are orphans from failed tasks.

A key consists of ``doc_id`` and ``copy``, the zero-based row number among rows with that id.
"""

import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    lengths_to_offsets,
    iter_sorted_groups,
)
from costward.llm.perfect_hash import PILOT, compute_buckets, compute_slots
from costward.sources.folders import Folder
from costward.storage import Storage
from costward.workspace import ship_package, create_local_df

MANIFEST = "manifest.json"
DOCUMENT_COLUMNS = (
    "doc_id bigint, copy bigint, file string, offset bigint, length bigint"
)
RECORD = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)
# Reads are coalesced for documents that start in the same block of this many token ids.
IDS_PER_READ = 2**18
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, backed by its manifest.

    Each entry in ``shards`` has a ``file``, its global token offset (``start``), its first
    document's id (``first_id``) and the number of rows with that id in earlier shards
    (``copies_before``). Each ``index_parts`` entry has ``file`` and ``n_keys``, or is None if empty.
    """

    path: str
    folder: Folder
    id_type: str
    shards: list[dict]
    index_parts: list[dict | None]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        storage = Storage(spark, path)
        manifest = json.loads(storage.read_text(f"{path}/{MANIFEST}"))
        return cls(storage.absolute(path), Folder.at(spark, path), **manifest)

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return every key (``doc_id``, ``copy``) with its ``shard``, ``offset`` and ``length``."""
        rows = [
            (shard["file"], shard_id, shard["first_id"], shard["copies_before"])
            for shard_id, shard in enumerate(self.shards)
        ]
        shards_df = create_local_df(
            spark, rows, "file string, shard int, first_id bigint, before bigint"
        )
        documents_df = spark.read.schema(DOCUMENT_COLUMNS).parquet(
            f"{self.path}/documents"
        )
        copies_before = F.when(
            F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("before")
        ).otherwise(0)
        copy = (F.col("copy") + copies_before).alias("copy")
        return documents_df.join(shards_df, "file").select(
            "doc_id", copy, "shard", "offset", "length"
        )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Uses three reads and no Spark."""
        key = f"{'' if doc_id is None else doc_id}#{copy}"
        hash_inputs = (key.encode(), f"#{key}".encode())
        hashes = [
            xxhash.xxh64_intdigest(data, _SPARK_HASH_SEED) for data in hash_inputs
        ]
        key_hash, fingerprint = np.array(hashes, np.uint64).view(np.int64).reshape(2, 1)
        part = self.index_parts[key_hash[0] % len(self.index_parts)]
        if part is None:
            return None
        n_keys = part["n_keys"]
        with self._open(part["file"]) as index_file:
            pilot = _read_array(
                index_file, PILOT, compute_buckets(key_hash, n_keys)[0], 1
            )
            slot = compute_slots(fingerprint, pilot, n_keys)[0]
            record = _read_array(
                index_file, RECORD, slot, 1, skip=n_keys * PILOT.itemsize
            )[0]
        if record["fingerprint"] != fingerprint[0]:
            return None
        with self._open(self.shards[record["shard"]]["file"]) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), record["offset"], record["length"]
            )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up each row's ``doc_id`` and ``copy`` (0 if absent) and read its token ids.

        Returns the key, ``start`` (the global token offset), ``n_tokens`` and ``ids``
        (little-endian 32-bit). Unknown keys are dropped; duplicate keys each produce a row.
        """
        ship_package(keys_df.sparkSession)
        copy = F.col("copy") if "copy" in keys_df.columns else F.lit(0)
        lookup_df = keys_df.select(
            F.col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
        )
        locations_df = (
            with_key_hashes(lookup_df, len(self.index_parts))
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self._locate,
                "doc_id long, copy long, shard int, offset long, length int",
            )
        )
        return (
            locations_df.repartition("shard", F.floor(F.col("offset") / IDS_PER_READ))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._load,
                "doc_id long, copy long, start long, n_tokens long, ids binary",
            )
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, part_batches in iter_sorted_groups(batches, "part"):
            if (part := self.index_parts[part_id]) is None:
                continue
            n_keys = part["n_keys"]
            with self._open(part["file"]) as index_file:
                pilots = _read_array(index_file, PILOT, 0, n_keys)
                records = _read_array(index_file, RECORD, 0, n_keys, skip=pilots.nbytes)
            for keys in part_batches:
                fingerprints = keys["fingerprint"].to_numpy()
                buckets = compute_buckets(keys["key_hash"].to_numpy(), n_keys)
                candidates = records[
                    compute_slots(fingerprints, pilots[buckets], n_keys)
                ]
                columns = {
                    name: candidates[name] for name in ("shard", "offset", "length")
                }
                locations = pa.record_batch(
                    {"doc_id": keys["doc_id"], "copy": keys["copy"]} | columns
                )
                yield locations.filter(candidates["fingerprint"] == fingerprints)

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in iter_sorted_groups(batches, "shard"):
            with self._open(self.shards[shard_id]["file"]) as shard_file:
                for locations in itertools.chain.from_iterable(
                    map(_group_nearby_reads, shard_batches)
                ):
                    offsets = locations["offset"].to_numpy()
                    lengths = locations["length"].to_numpy().astype(np.int64)
                    starts = offsets - offsets[0]
                    read_length = starts[-1] + lengths[-1]
                    buffer = _read_array(
                        shard_file, np.dtype(self.id_type), offsets[0], read_length
                    )
                    ids = [
                        buffer[start:end]
                        for start, end in zip(starts, starts + lengths)
                    ]
                    packed = to_binary_array(
                        np.concatenate(ids, dtype=TOKEN_ID), lengths_to_offsets(lengths)
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": locations["doc_id"],
                            "copy": locations["copy"],
                            "start": self.shards[shard_id]["start"] + offsets,
                            "n_tokens": lengths,
                            "ids": packed.cast(pa.binary()),
                        }
                    )

    def _open(self, name: str) -> pa.NativeFile:
        filesystem, file_path = self.folder.locate(name)
        return filesystem.open_input_file(file_path)


def with_key_hashes(keys_df: DataFrame, n_parts: int) -> DataFrame:
    """Add each key's ``key_hash``, ``fingerprint`` and index ``part``, as ``get`` computes them."""
    key = F.concat_ws(
        "", F.col("doc_id").cast("string"), F.lit("#"), F.col("copy").cast("string")
    )
    hashes = {
        "key_hash": F.xxhash64(key),
        "fingerprint": F.xxhash64(F.concat(F.lit("#"), key)),
    }
    return keys_df.withColumns(hashes).withColumn(
        "part", F.pmod("key_hash", F.lit(n_parts))
    )


def _group_nearby_reads(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split offset-sorted document locations into groups of nearby reads, limited by token count."""
    offset_buckets = places["offset"].to_numpy() // IDS_PER_READ
    size_buckets = np.cumsum(places["length"].to_numpy(), dtype=np.int64) // (
        4 * IDS_PER_READ
    )
    boundaries = np.flatnonzero(np.diff(offset_buckets) | np.diff(size_buckets)) + 1
    for start, end in itertools.pairwise([0, *boundaries, len(places)]):
        yield places.slice(start, end - start)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, count)
