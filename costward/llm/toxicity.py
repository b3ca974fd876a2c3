"""Score documents for toxicity and extract toxic spans with a linear-chain CRF.

``train_tagger`` fits the CRF to labelled tokens. When only document labels are available,
``train_toxicity_model`` first derives token labels from cues overrepresented in toxic documents.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.llm.arrays import (
    to_binary_array,
    code_points,
    flatten_bytes,
    is_letter,
    lengths_to_offsets,
)
from costward.llm.crf import ChainModel, fit_chain_model, forward_backward
from costward.llm.frames import sanitized_text, with_text_columns
from costward.llm.learning import fit_logistic, sigmoid
from costward.llm.toxic_cues import STEM_LENGTHS, WORD_END, find_cues
from costward.workspace import materialize_as_table

SAMPLE_DOCUMENTS = 8_000
SAMPLE_PASSAGES = 5_000
PASSAGE_WORDS = 32
TOXICITY_THRESHOLD = 0.5
# Truncate words to this length to bound feature size.
_MAX_FEATURE_LETTERS = 48
# Tagging needs about 35 times the text size in memory, so use smaller blocks than usual.
_BLOCK_BYTES = 2**19
_SKETCH_SIZE = 16
_TAGGER_PENALTY = 0.02
_SCORE_PENALTY = 0.1
_RESULT_COLUMNS = "score double, toxic_spans array<struct<start bigint, end bigint>>"


class Tokens(NamedTuple):
    """Lowercased words (runs of letters) in a batch of texts, with their code point offsets."""

    words: pa.DictionaryArray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        # Append a space so that a text's last word does not merge with the next text.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data = flatten_bytes(padded)[0]
        bounds = np.flatnonzero(
            np.diff(is_letter(code_points(str(data, "utf-8"))), prepend=False)
        )
        byte_bounds = np.flatnonzero(data & 0xC0 != 0x80)[bounds]
        words_and_gaps = to_binary_array(data, np.append(byte_bounds, len(data)))
        raw_words = words_and_gaps.take(
            np.arange(0, len(bounds), 2)
        ).dictionary_encode()
        normalized = pc.utf8_lower(raw_words.dictionary.cast(pa.string()))
        normalized = pc.utf8_slice_codeunits(normalized, 0, _MAX_FEATURE_LETTERS)
        doc_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        document = np.arange(len(texts)).repeat(
            np.diff(np.searchsorted(bounds[0::2], doc_offsets))
        )
        words = pa.DictionaryArray.from_arrays(raw_words.indices, normalized)
        return cls(
            words,
            document,
            bounds[0::2] - doc_offsets[document],
            bounds[1::2] - doc_offsets[document],
        )


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with whole-word, stem and suffix features, indexed by position in ``names``."""

    names: pa.Array
    chain: ChainModel

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability of being toxic, given its whole document."""
        word_scores = self.chain.scores(
            _feature_indices(tokens.words.dictionary, self.names)
        )
        token_scores = word_scores[tokens.words.indices.to_numpy()]
        return forward_backward(
            token_scores, _is_chain_start(tokens.document), self.chain.coupling
        ).tagged


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and a logistic regression that maps its marginals to a document score."""

    tagger: SpanTagger
    coefficients: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(tokens)
        scores = sigmoid(
            _compute_document_features(tokens, marginals, len(texts))
            @ self.coefficients
        )
        return scores, _extract_toxic_spans(
            tokens, marginals >= TOXICITY_THRESHOLD, len(texts)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (end-exclusive code point offsets).

    Every word is tagged and results depend only on the text, so duplicate rows get identical
    results. Null or empty text scores the same as text without toxic words. No shuffle is needed.
    The model is broadcast: it has at most eight features per word in the training passages.
    """
    return with_text_columns(docs, model.judge, _RESULT_COLUMNS, _BLOCK_BYTES)


def train_tagger(
    passages_df: DataFrame,
    sample_size: int = SAMPLE_PASSAGES,
    is_suspect: Column | None = None,
) -> SpanTagger:
    """Fit the CRF to short passages with lowercase ``words`` and equal-length boolean ``tags``.

    Samples up to ``sample_size`` passages that match ``is_suspect`` (by default, those with a
    toxic word) and up to ``sample_size`` that do not.
    """
    is_suspect = F.array_contains("tags", True) if is_suspect is None else is_suspect
    valid_df = passages_df.filter(F.size("words") == F.size("tags"))
    strata = [
        valid_df.filter(condition).select("words", "tags")
        for condition in (is_suspect, ~is_suspect)
    ]
    sampled_dfs = [
        df.orderBy(F.xxhash64("words", "tags")).limit(sample_size) for df in strata
    ]
    sample = pa.concat_tables(df.toArrow() for df in sampled_dfs)
    words = sample["words"].combine_chunks()
    tokens = words.flatten().fill_null("").dictionary_encode()
    tags = sample["tags"].combine_chunks().flatten().fill_null(False).to_numpy(False)
    feature_names = pa.concat_arrays(
        _extract_features(tokens.filter(tags).dictionary_decode())
    ).unique()
    features = _feature_indices(tokens.dictionary, feature_names)
    is_first = _is_chain_start(words.value_parent_indices().to_numpy())
    if not tags.any():
        return SpanTagger(
            feature_names, ChainModel(np.zeros(1), bias=-np.inf, coupling=0)
        )
    chain = fit_chain_model(
        features, tokens.indices.to_numpy(), tags, is_first, _TAGGER_PENALTY
    )
    return SpanTagger(feature_names, chain)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Train on at most ``sample_size`` documents for each value of ``toxic`` in ``labels``.

    Null labels are ignored, and conflicting labels resolve to toxic. Near-duplicates are dropped
    so their rare words are not mistaken for cues. Without labels, nothing is classified as toxic.
    """
    sample_df = _sample_labelled_documents(docs, labels, sample_size)
    tag_passages = functools.partial(
        _tag_passages_with_cues, cues=pa.array(find_cues(sample_df), pa.string())
    )
    schema = "passages array<struct<words array<string>, is_cue array<boolean>>>"
    segmented_df = with_text_columns(sample_df, tag_passages, schema, _BLOCK_BYTES)
    exploded_df = segmented_df.select("toxic", F.inline("passages"))
    tags = F.transform("is_cue", lambda is_cue: is_cue & F.col("toxic"))
    passages_df = materialize_as_table(exploded_df.withColumn("tags", tags))
    # Sample cues from clean and toxic documents at the same rate to learn each cue's reliability.
    tagger = train_tagger(passages_df, is_suspect=F.array_contains("is_cue", True))

    def compute_features(texts: pa.Array) -> list[list]:
        tokens = Tokens.of(texts)
        return [
            _compute_document_features(
                tokens, tagger.marginals(tokens), len(texts)
            ).tolist()
        ]

    features_df = with_text_columns(
        sample_df, compute_features, "summary array<double>", _BLOCK_BYTES
    )
    # Add a synthetic empty, clean document so the score is defined even without labels.
    rows = [([1, 0, 0], False, 1)]
    rows += sorted(features_df.select("summary", "toxic", "weight").collect())
    return ToxicityModel(
        tagger, fit_logistic(*map(np.array, zip(*rows)), _SCORE_PENALTY)
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample ``text`` by boolean ``toxic`` label, with a ``weight`` to restore class proportions."""
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels_df = materialize_as_table(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    toxic_df, clean_df = (
        doc_labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
        .withColumn("weight", F.lit(max(class_counts.get(label, 0) / size, 1.0)))
        for label in (True, False)
    )
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    deduped_df = sample_df.groupBy("doc_id", "toxic", "weight").agg(
        F.min(sanitized_text()).alias("text")
    )
    return _drop_near_duplicates(materialize_as_table(deduped_df))


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep documents with the lowest id in their class for most of their bottom-k shingle hashes."""
    shingles = F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5)))
    sketch = F.slice(F.sort_array(F.array_distinct(shingles)), 1, _SKETCH_SIZE)
    words_df = sample_df.select(
        "doc_id", "toxic", F.split("text", r"\s+").alias("words")
    )
    sketches_df = words_df.select("doc_id", "toxic", F.explode(sketch).alias("shingle"))
    is_first = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("toxic", "shingle")
    )
    novelty_df = (
        sketches_df.withColumn("own", is_first.cast("int"))
        .groupBy("doc_id")
        .agg(F.avg("own"))
    )
    retained_ids_df = materialize_as_table(
        novelty_df.filter(F.col("avg(own)") > 0.5).select("doc_id")
    )
    return sample_df.join(retained_ids_df, "doc_id", "left_semi")


def _tag_passages_with_cues(texts: pa.Array, cues: pa.Array) -> list[pa.Array]:
    """Split each text into passages of ``PASSAGE_WORDS`` words and flag words that match a cue."""
    tokens = Tokens.of(texts)
    is_cue = (_feature_indices(tokens.words.dictionary, cues) >= 0).any(axis=1)
    doc_offsets = np.searchsorted(tokens.document, np.arange(len(texts) + 1))
    positions = np.arange(len(tokens.document)) - doc_offsets[tokens.document]
    bounds = np.append(np.flatnonzero(positions % PASSAGE_WORDS == 0), len(positions))
    per_word = [
        tokens.words.dictionary_decode(),
        is_cue[tokens.words.indices.to_numpy()],
    ]
    per_passage = [pa.ListArray.from_arrays(bounds, values) for values in per_word]
    passages = pa.StructArray.from_arrays(per_passage, ["words", "is_cue"])
    return [pa.ListArray.from_arrays(np.searchsorted(bounds, doc_offsets), passages)]


def _extract_features(words: pa.Array) -> Sequence[pa.Array]:
    whole_word = pc.binary_join_element_wise(words, WORD_END, "")
    suffix = pc.binary_join_element_wise("-", pc.utf8_slice_codeunits(words, -4), "")
    return [
        whole_word,
        suffix,
        *(pc.utf8_slice_codeunits(whole_word, 0, size) for size in STEM_LENGTHS),
    ]


def _feature_indices(words: pa.Array, feature_names: pa.Array) -> np.ndarray:
    """Return one row per word with its features' indices in ``feature_names``, or -1 if absent."""
    features = _extract_features(words)
    indices = pc.index_in(pa.concat_arrays(features), feature_names).fill_null(-1)
    return indices.to_numpy().reshape(len(features), len(words)).T


def _is_chain_start(chain_ids: np.ndarray) -> np.ndarray:
    return np.diff(chain_ids, prepend=-1) != 0


def _compute_document_features(
    tokens: Tokens, marginals: np.ndarray, n_documents: int
) -> np.ndarray:
    """Return an intercept and log1p of each document's expected toxic words, total and per 100."""
    expected_toxic = np.bincount(tokens.document, marginals, n_documents)
    n_words = np.bincount(tokens.document, minlength=n_documents).clip(min=1)
    log_features = np.log1p([expected_toxic, 100 * expected_toxic / n_words])
    return np.column_stack([np.ones(n_documents), *log_features])


def _extract_toxic_spans(
    tokens: Tokens, is_toxic: np.ndarray, n_documents: int
) -> pa.Array:
    """Return the spans of consecutive toxic tokens in each document."""
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~_is_chain_start(tokens.document)
    is_start = is_toxic & ~continues_span
    is_end = is_toxic & ~np.roll(continues_span, -1)
    spans = pa.StructArray.from_arrays(
        [tokens.start[is_start], tokens.end[is_end]], ["start", "end"]
    )
    doc_offsets = np.searchsorted(tokens.document[is_start], np.arange(n_documents + 1))
    return pa.ListArray.from_arrays(doc_offsets, spans)
