"""Substring deduplication: remove long repeated spans using content-defined chunking."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.llm.arrays import lengths_to_offsets
from costward.llm.chunking import Chunks, chunk_text
from costward.llm.frames import (
    join_document_results,
    with_passthrough_columns,
    sanitized_text,
    with_computed_columns,
    with_text_columns,
    with_text_key,
)
from costward.workspace import materialize_as_table

MIN_SPAN_WORDS = 20
_RESULT_COLUMNS = (
    "removed_spans array<struct<start bigint, end bigint>>,"
    " n_removed_words bigint, n_shared_words bigint, kept_text string"
)


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_SPAN_WORDS
) -> DataFrame:
    """Add ``removed_spans`` (code points, end-exclusive), ``n_removed_words`` and ``kept_text``.

    A chunk is a duplicate if its digest occurs under a smaller ``doc_id`` or earlier in the same
    text. Runs of duplicate chunks with at least ``min_words`` words are removed. Chunk and span
    boundaries do not align, so about six words remain at each end, and at most 30 in total. The
    default therefore detects every exact repeat of 50 or more words, regardless of position.
    ``n_shared_words`` counts the words in such runs shared with any earlier or later document.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are only deduplicated internally. Empty input gives empty output.
    Digests are aggregated before the shuffle, and texts are shuffled once, to join them to their
    duplicate chunk indices.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        joined_df = join_document_results(df, _find_shared_chunks(df))
        remove_spans = functools.partial(_remove_duplicate_spans, min_words=min_words)
        inputs = [sanitized_text(), F.col("owned"), F.col("borrowed")]
        return with_computed_columns(
            joined_df, remove_spans, _RESULT_COLUMNS, *inputs
        ).drop("owned", "borrowed")

    return with_passthrough_columns(docs, ["doc_id", "text"], deduplicate)


def _find_shared_chunks(docs: DataFrame) -> DataFrame:
    """Return the indices of each document's chunks that also occur in other documents.

    A chunk is listed in ``owned`` for the smallest ``doc_id`` and in ``borrowed`` for the others.
    """
    docs_with_id = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    hashed_df = with_text_columns(
        docs_with_id, _compute_chunk_digests, "digests array<bigint>"
    )
    digest_df = materialize_as_table(with_text_key(hashed_df).drop("text"))
    chunks = digest_df.select(
        "doc_id", "text_key", F.posexplode("digests").alias("chunk", "digest")
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_holder")
    )
    # Materialize so that AQE can split join partitions skewed by a hot digest.
    shared = materialize_as_table(
        doc_id_ranges.filter("owner != last_holder").drop("last_holder")
    )
    matches = chunks.join(shared.hint("shuffle_hash"), "digest")
    is_first = F.expr("doc_id = owner")
    return matches.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.when(is_first, F.col("chunk"))).alias("owned"),
        F.collect_set(F.when(~is_first, F.col("chunk"))).alias("borrowed"),
    )


def _compute_chunk_digests(texts: pa.Array) -> list[pa.Array]:
    digests = [chunk_text(text).digests for text in texts.cast(pa.binary()).to_pylist()]
    offsets = lengths_to_offsets([len(doc_digests) for doc_digests in digests]).astype(
        np.int32
    )
    return [pa.ListArray.from_arrays(offsets, np.concatenate(digests))]


def _remove_duplicate_spans(
    texts: pa.Array, owned: pa.Array, borrowed: pa.Array, min_words: int
) -> list:
    rows = zip(
        texts.cast(pa.binary()).to_pylist(), owned.to_pylist(), borrowed.to_pylist()
    )
    return list(
        zip(
            *(
                _deduplicate_document(
                    text, originals or [], duplicates or [], min_words
                )
                for text, originals, duplicates in rows
            )
        )
    )


def _deduplicate_document(
    text: bytes, owned: list[int], borrowed: list[int], min_words: int
) -> tuple:
    """Deduplicate one document and return its values for ``_RESULT_COLUMNS``."""
    chunks = chunk_text(text)
    indices = np.arange(len(chunks.digests))
    local_duplicates = np.delete(
        indices, np.unique(chunks.digests, return_index=True)[1]
    ).tolist()
    runs, n_removed = _find_long_runs(chunks, borrowed + local_duplicates, min_words)
    _, n_shared = _find_long_runs(chunks, borrowed + owned, min_words)
    spans = []
    kept_segments = []
    byte_offset = 0
    char_offset = 0
    for start, end in runs:
        kept_segments.append(text[byte_offset:start])
        span_start = char_offset + len(kept_segments[-1].decode())
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode())
        spans.append((span_start, char_offset))
    return spans, n_removed, n_shared, b"".join([*kept_segments, text[byte_offset:]])


def _find_long_runs(
    chunks: Chunks, indices: list[int], min_words: int
) -> tuple[list, int]:
    """Return byte ranges and total words for runs of the given chunks that reach ``min_words``."""
    is_selected = np.zeros(len(chunks.digests) + 2, bool)
    is_selected[1:-1][indices] = True
    runs = np.flatnonzero(is_selected[1:] != is_selected[:-1]).reshape(-1, 2)
    n_words = chunks.word_bounds[runs[:, 1]] - chunks.word_bounds[runs[:, 0]]
    is_long = n_words >= min_words
    return chunks.byte_bounds[runs[is_long]].tolist(), int(n_words[is_long].sum())
