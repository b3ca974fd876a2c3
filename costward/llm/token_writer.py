"""Tokenize a corpus into a token store. See :mod:`costward.llm.token_store` for the file layout."""

import dataclasses
import functools
import itertools
import json
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.llm.frames import iter_text_blocks, sanitized_text
from costward.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from costward.llm.token_store import (
    DOCUMENT_COLUMNS,
    MANIFEST,
    RECORD,
    TokenStore,
    with_key_hashes,
)
from costward.llm.tokenizing import DocumentEncoder
from costward.sources.folders import Folder
from costward.storage import Storage
from costward.workspace import ship_package, get_shuffle_partitions

IDS_PER_SHARD = 2**29
KEYS_PER_INDEX_PART = 500_000


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> TokenStore:
    """Write each document's token ids plus ``end_id`` to a new store at ``path``, by ``doc_id``.

    Null or empty text produces only ``end_id``. Every row is stored: null ids sort first, and rows
    with duplicate ids are ordered by text hash and distinguished by ``copy``. Empty input produces
    an empty store. Other columns are ignored.

    Executors write through PyArrow filesystems with unique file names per task attempt, so retries
    never overwrite another attempt's file. Only one row per shard and index partition is collected.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession, path)
    if storage.names(path):
        raise FileExistsError(f"{path} is not empty")
    for folder in ("tokens", "index"):
        storage.make_folder(f"{path}/{folder}")
    ship_package(spark)
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    id_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    store = TokenStore(storage.absolute(path), Folder.at(spark, path), id_type, [], [])

    # Break ties on the input partition id so that even identical rows can span partitions.
    sort_keys = [F.col("doc_id"), F.xxhash64("text"), F.col("origin")]
    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = functools.partial(
        _write_shards, store=store, encoder=encoder, limit=IDS_PER_SHARD
    )
    sorted_df.mapInArrow(write_partition, DOCUMENT_COLUMNS).write.parquet(
        f"{store.path}/documents"
    )

    store = dataclasses.replace(store, shards=_describe_shards(spark, store))
    store = dataclasses.replace(store, index_parts=_write_index(spark, store))
    manifest = {
        "id_type": id_type,
        "shards": store.shards,
        "index_parts": store.index_parts,
    }
    storage.write_text(f"{path}/{MANIFEST}", json.dumps(manifest))
    return store


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    store: TokenStore,
    encoder: DocumentEncoder,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's token ids to shards named in sort order, and yield document metadata."""
    blocks = (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    )
    for shard_index, first_block in enumerate(blocks):
        file = f"tokens/{TaskContext.get().partitionId():08}-{shard_index:06}-{uuid.uuid4().hex}.bin"
        n_written, last_id, copy = 0, None, -1
        with _open_output_stream(store, file) as output:
            for block in itertools.chain([first_block], blocks):
                ids, offsets = encoder.encode(block["text"])
                output.write(ids.astype(store.id_type))
                copies = []
                for doc_id in block["doc_id"].to_pylist():
                    last_id, copy = doc_id, copy + 1 if doc_id == last_id else 0
                    copies.append(copy)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "copy": copies,
                        "file": pa.repeat(file, len(block)),
                        "offset": n_written + offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )
                n_written += len(ids)
                if n_written >= limit:
                    break


def _describe_shards(spark: SparkSession, store: TokenStore) -> list[dict]:
    documents_df = spark.read.schema(DOCUMENT_COLUMNS).parquet(
        f"{store.path}/documents"
    )
    stats_df = documents_df.groupBy("file").agg(
        F.count("*"),
        F.sum("length"),
        F.min_by("doc_id", "offset"),
        F.max_by("doc_id", "offset"),
        F.max_by("copy", "offset"),
    )
    shards = []
    start = 0
    prev_id = None
    prev_copies = 0
    for file, n_documents, n_ids, first_id, last_id, last_copy in sorted(
        stats_df.collect()
    ):
        copies_before = prev_copies if first_id == prev_id else 0
        metadata = {"file": file, "start": start, "n_documents": n_documents}
        shards.append(
            {**metadata, "first_id": first_id, "copies_before": copies_before}
        )
        start += n_ids
        prev_id = last_id
        prev_copies = last_copy + 1 + (copies_before if last_id == first_id else 0)
    return shards


def _write_index(spark: SparkSession, store: TokenStore) -> list[dict | None]:
    total_keys = sum(shard["n_documents"] for shard in store.shards)
    n_parts = max(
        get_shuffle_partitions(spark), math.ceil(total_keys / KEYS_PER_INDEX_PART)
    )

    def write_index_part(keys: pa.Table) -> pa.Table:
        part_id = keys["part"][0].as_py()
        n_keys = len(keys)
        hashes = keys["key_hash"].to_numpy()
        fingerprints = keys["fingerprint"].to_numpy()
        pilots = find_pilots(hashes, fingerprints)
        slots = compute_slots(
            fingerprints, pilots[compute_buckets(hashes, n_keys)], n_keys
        )
        records = np.zeros(n_keys, RECORD)
        for field in RECORD.names:
            records[field][slots] = keys[field].to_numpy()
        file = f"index/{part_id:08}-{uuid.uuid4().hex}.mph"
        with _open_output_stream(store, file) as output:
            output.write(pilots.tobytes() + records.tobytes())
        return pa.table({"part": [part_id], "file": [file], "n_keys": [n_keys]})

    grouped_keys = (
        with_key_hashes(store.documents(spark), n_parts)
        .drop("doc_id", "copy")
        .groupBy("part")
    )
    rows = grouped_keys.applyInArrow(
        write_index_part, "part bigint, file string, n_keys bigint"
    ).collect()
    parts_by_id = {
        part_id: {"file": file, "n_keys": n_keys} for part_id, file, n_keys in rows
    }
    return [parts_by_id.get(part_id) for part_id in range(n_parts)]


def _open_output_stream(store: TokenStore, name: str) -> pa.NativeFile:
    filesystem, file_path = store.folder.locate(name)
    return filesystem.open_output_stream(file_path)
