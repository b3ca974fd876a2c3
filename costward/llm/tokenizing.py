"""Tokenize text with the ``tokenizers`` library, caching token ids to avoid re-encoding words."""

import functools
import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costward.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    flatten_bytes,
    is_space,
    concat_ranges,
    lengths_to_offsets,
)
from costward.workspace import ship_file

# Approximate memory limit for each Python worker's cache of token ids by segment.
CACHE_BYTES = 32 * 2**20
# Reset the cache once misses exceed this multiple of its size, in case the text has drifted.
_MISSES_PER_REFILL = 20
_MAX_CHUNKS = 100
_SEGMENTS_PER_CALL = 64


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (F.octet_length(ids) / TOKEN_ID.itemsize).cast("bigint")


@dataclass(frozen=True)
class ShippedFile:
    """A file that Spark distributes to every executor, including replacement executors."""

    name: str

    @classmethod
    def of(cls, spark: SparkSession, content: bytes) -> "ShippedFile":
        name = f"costward-{hashlib.sha256(content).hexdigest()}"
        ship_file(spark, name, lambda: content)
        return cls(name)

    @property
    def local_path(self) -> str:
        return SparkFiles.get(self.name)


def split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each whitespace run; return the segments and each text's segment offset.

    A segment is a word with its leading whitespace. Tokens never cross these boundaries if the
    tokenizer splits on whitespace. Rare runs that may start with non-ASCII whitespace are not split.
    """
    data, offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    starts = np.flatnonzero(space_mask[1:] > space_mask[:-1]) + 1
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    two_back = data.take(starts - 2, mode="clip")
    three_back = data.take(starts - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = (two_back != 0xC2) & (
        (three_back < 0xE1) | (three_back > 0xE3)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).view(pa.large_string())
    return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)


class DocumentEncoder:
    """Encode text batches as ``tokenizers`` does without special tokens, appending ``end_id``.

    The tokenizer must split before whitespace, as byte-level and word-level BPE do. It is
    rejected if encoding a sample text whole and segment by segment gives different token ids.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        self._file = ShippedFile.of(spark, Path(tokenizer_path).read_bytes())
        self._end_id = end_id
        tokenizer = _load(self._file).tokenizer
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        sample = "One, two.\n\n  It's\t3 !\r\nend "
        expected = tokenizer.encode(sample, add_special_tokens=False).ids
        if self.encode(pa.array([sample]))[0][:-1].tolist() != expected:
            raise ValueError(
                f"{tokenizer_path} has tokens that span the start of white space"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the end offset."""
        segments, segment_offsets = split_segments(texts)
        ids_per_segment = (
            _load(self._file).ids_of(segments.dictionary).take(segments.indices)
        )
        data, byte_offsets = flatten_bytes(
            concat_ranges(ids_per_segment, segment_offsets)
        )
        offsets = byte_offsets // TOKEN_ID.itemsize
        ids = np.insert(data.view(TOKEN_ID), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))


class _CachedTokenizer:
    """Tokenizer wrapper that caches the first segments it sees, which tend to be frequent ones."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids for each segment. The segments must be distinct."""
        # Build the hash table on the small input and probe it with the much larger cache.
        matches = pc.index_in(self._known["segment"], segments)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        new_entries = self._ask_library(segments.take(misses))
        id_chunks = [
            *self._known["ids"].filter(matches.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        self._missed_bytes += new_entries.nbytes
        if self._missed_bytes > _MISSES_PER_REFILL * CACHE_BYTES:
            self._forget()
        elif len(new_entries) and self._missed_bytes <= CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["ids"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        return pa.concat_arrays(id_chunks).take(np.argsort(np.append(hits, misses)))

    def _forget(self) -> None:
        self._known, self._missed_bytes = (
            self._ask_library(pa.array([], pa.large_string())),
            0,
        )

    def _ask_library(self, segments: pa.Array) -> pa.Table:
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        ids = []
        counts = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            words = texts[start : start + _SEGMENTS_PER_CALL]
            encoded = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(counts[start:], np.array(encoded.word_ids, np.int64), 1)
        packed = to_binary_array(np.array(ids, TOKEN_ID), lengths_to_offsets(counts))
        return pa.table({"segment": segments, "ids": packed})


@functools.lru_cache(maxsize=1)
def _load(file: ShippedFile) -> _CachedTokenizer:
    return _CachedTokenizer(file.local_path)
