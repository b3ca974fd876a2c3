"""BPE encoding and decoding, with a compiled lexicon of frequent words to speed up encoding.

Token ids are byte strings of little-endian unsigned 32-bit integers. The lexicon only affects
speed: words not in it fall back to exact BPE merges, so the ids match the ``tokenizers`` library.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.llm.arrays import TOKEN_ID, concat_ranges, replace_masked
from costward.llm.bpe_vocabulary import BytePairVocabulary
from costward.llm.frames import (
    with_passthrough_columns,
    iter_text_blocks,
    sanitized_text,
    with_computed_columns,
    with_text_columns,
)
from costward.llm.tokenizing import ShippedFile, split_segments
from costward.llm.transducer import Transducer, compile_transducer
from costward.workspace import materialize_as_table, ship_package

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec backed by vocabulary and lexicon files distributed to every executor.

    The methods add columns row by row, without a shuffle, so duplicate rows get identical results.
    Null text and null ids are treated as empty. Special tokens in the text map to their ids.
    """

    vocabulary: ShippedFile
    lexicon: ShippedFile

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> "BytePairCodec":
        """Build a codec with up to ``lexicon_words`` of the most frequent words in its lexicon."""
        spark = docs.sparkSession
        file = ShippedFile.of(spark, Path(tokenizer_path).read_bytes())
        vocabulary = _load_vocabulary(file)
        words = _get_most_frequent_words(_count_words(docs, file), lexicon_words)
        encoded_words = zip(words.to_pylist(), vocabulary.merge(words).to_pylist())
        entries = {
            word: np.frombuffer(ids, TOKEN_ID).tolist() for word, ids in encoded_words
        }
        entries |= {
            token.encode(): [token_id]
            for token, token_id in vocabulary.special_ids.items()
        }
        return cls(file, ShippedFile.of(spark, compile_transducer(entries)))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a new ``ids`` column."""
        return with_text_columns(
            docs, lambda texts: [self._encode(texts)], "ids binary"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a new ``decoded`` text column."""

        def decode_batch(ids: pa.Array) -> list[list[str]]:
            return [_load_vocabulary(self.vocabulary).decode(ids)]

        ids = F.coalesce(F.col("ids"), F.lit(b""))
        return with_passthrough_columns(
            encoded_df,
            ["ids"],
            lambda df: with_computed_columns(df, decode_batch, "decoded string", ids),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in one pass through the Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, list[str]]:
            ids = self._encode(texts)
            return ids, _load_vocabulary(self.vocabulary).decode(ids)

        return with_text_columns(docs, encode_and_decode, "ids binary, decoded string")

    def _encode(self, texts: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(self.vocabulary)
        segments, doc_offsets = split_segments(texts)
        segment_words = vocabulary.split_words(segments.dictionary)
        words = segment_words.flatten().dictionary_encode()
        lexicon_ids, in_lexicon = _load_lexicon(self.lexicon).lookup(words.dictionary)
        fallback_ids = vocabulary.merge(words.dictionary.filter(~in_lexicon))
        ids = replace_masked(lexicon_ids, ~in_lexicon, fallback_ids)
        ids_per_segment = concat_ranges(
            ids.take(words.indices), segment_words.offsets.to_numpy()
        )
        return concat_ranges(ids_per_segment.take(segments.indices), doc_offsets)


def _count_words(docs: DataFrame, file: ShippedFile) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                segments = split_segments(batch["text"][block])[0]
                segment_words = _load_vocabulary(file).split_words(segments.dictionary)
                words = segment_words.flatten().dictionary_encode()
                weights = np.bincount(segments.indices)[
                    segment_words.value_parent_indices()
                ]
                counts = np.bincount(words.indices, weights).astype(np.int64)
                yield pa.record_batch(
                    {"word": words.dictionary.cast(pa.string()), "count": counts}
                )

    ship_package(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_batches, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(word_counts: DataFrame, size: int) -> pa.Array:
    """Return at most ``size`` of the most frequent words, using a histogram to find the cutoff.

    Words tied at the cutoff count are all excluded.
    """
    is_eligible = (F.col("count") > 1) & (
        F.octet_length("word") <= MAX_LEXICON_WORD_BYTES
    )
    eligible_df = materialize_as_table(word_counts.filter(is_eligible))
    histogram = eligible_df.groupBy("count").agg(F.count("*")).orderBy(F.desc("count"))
    cutoff_count = 0
    for count, n_words in histogram.take(size + 1):
        if (size := size - n_words) < 0:
            cutoff_count = count
            break
    top_words = eligible_df.filter(F.col("count") > cutoff_count).toArrow()
    return top_words["word"].combine_chunks().cast(pa.binary())


@functools.lru_cache(maxsize=2)
def _load_vocabulary(file: ShippedFile) -> BytePairVocabulary:
    return BytePairVocabulary(Path(file.local_path).read_bytes())


@functools.lru_cache(maxsize=2)
def _load_lexicon(file: ShippedFile) -> Transducer:
    return Transducer(file.local_path)
