import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from costward.llm import frames, queries, token_writer, tokenizing
from costward.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from costward.llm.token_store import TokenStore
from costward.llm.token_writer import write_token_store
from costward.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from costward.sources.dataset import read_table
from costward.workspace import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = queries.WORD_LEVEL_VOCABULARY


def tokenize_rows(rows):
    ids_per_doc = reference_token_ids(VOCABULARY, [text for _, text in rows])
    return [
        (doc_id, [*token_ids, 2]) for (doc_id, _), token_ids in zip(rows, ids_per_doc)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    bucket_hashes, slot_hashes = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, size)
    )
    pilots = find_pilots(bucket_hashes, slot_hashes)
    assert sorted(
        compute_slots(slot_hashes, pilots[compute_buckets(bucket_hashes, size)], size)
    ) == list(range(size))


@pytest.mark.parametrize("cache_bytes", [0, 10**6])
@pytest.mark.parametrize("vocabulary", [VOCABULARY, queries.BYTE_LEVEL_VOCABULARY])
def test_segmented_encoding_matches_reference_tokenizer(
    spark, monkeypatch, vocabulary, cache_bytes
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", cache_bytes)
    fragments = [" ", "\n", " ", " ", "é", "́", "'s", "A", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += map("".join, itertools.product(fragments, repeat=4))
    encoder = DocumentEncoder(spark, get_tokenizer_path(vocabulary), 7)
    for _ in range(2):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == [
            [*doc_tokens, 7] for doc_tokens in reference_token_ids(vocabulary, texts)
        ]


def test_blocks_cover_all_texts_and_isolate_oversized_text():
    texts = ["ab", "", "cd", "efghijk", "l", ""]
    blocks = [texts[block] for block in frames.iter_text_blocks(pa.array(texts), 4)]
    assert blocks == [["ab", "", "cd"], ["efghijk"], ["l", ""]]


def test_key_lookup_handles_edge_cases_and_duplicate_ids(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(token_writer, "IDS_PER_SHARD", 50)
    rows = make_edge_case_rows() + [(50, generate_text(6, 5))] * 90
    docs_df = with_conflicting_columns(documents(spark, rows), ["origin"])
    path = tmp_path / "a store"
    write_token_store(docs_df, str(path), get_tokenizer_path(VOCABULARY), 2)

    store = TokenStore.open(spark, str(path))
    fetched = store.fetch(store.documents(spark)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched]
    assert sort_rows(actual) == sort_rows(tokenize_rows(rows))
    assert [doc_id for doc_id, _ in actual[2:]] == sorted(
        r[0] for r in rows if r[0] is not None
    )
    assert [row.start for row in fetched[1:]] == [
        row.start + row.n_tokens for row in fetched[:-1]
    ]
    assert [row["copy"] for row in fetched if row.doc_id == 50] == list(range(90))
    assert sum(shard["first_id"] == 50 for shard in store.shards) > 1

    payload = np.concatenate(
        [np.fromfile(path / shard["file"], "<u2") for shard in store.shards]
    )
    assert payload.tolist() == [token for _, token_ids in actual for token in token_ids]
    assert [
        (row.doc_id, store.get(row.doc_id, row["copy"]).tolist()) for row in fetched
    ] == actual
    assert all(store.get(doc_id) is None for doc_id in range(1_000, 1_200))
    keys_df = create_local_df(
        spark, [[4], [4], *([i] for i in range(1_000, 1_200))], "doc_id int"
    )
    assert [row.doc_id for row in store.fetch(keys_df).collect()] == [4, 4]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_tokenizer_path(VOCABULARY), 2
    store = write_token_store(*args)
    assert store.get(1) is None
    assert store.fetch(spark.range(5).toDF("doc_id")).collect() == []
    assert store.documents(spark).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_dataset_round_trips_through_token_store(spark, small_dataset):
    rows = sorted(
        read_table(spark, small_dataset, "documents").select("doc_id", "text").collect()
    )
    expected, offset = [], 0
    for doc_id, token_ids in tokenize_rows(rows):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_dataset).collect()))
        == expected
    )
