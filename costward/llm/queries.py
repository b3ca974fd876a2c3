"""Queries that run each operator on a full dataset and reduce large outputs to checksums.

A dataset is a directory with ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.llm.bpe import BytePairCodec
from costward.llm.language_id import identify_languages, train_language_model
from costward.llm.learning import is_held_out
from costward.llm.line_dedup import deduplicate_lines
from costward.llm.line_quality import assess_quality
from costward.llm.packing import tokenize_and_split, pack_pieces
from costward.llm.simhash import near_duplicate_groups
from costward.llm.substring_dedup import deduplicate_substrings
from costward.llm.token_store import TokenStore
from costward.llm.token_writer import write_token_store
from costward.llm.tokenizing import token_count, get_tokenizer_path
from costward.llm.top_k_search import quantize, search_top_k
from costward.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from costward.sources.dataset import read_table
from costward.workspace import scratch_folder

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_LEVEL_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 0
STORE_END_ID = 2
QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences."""
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_VOCABULARY)
    pieces = tokenize_and_split(
        _read_texts(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read each one back by key."""
    path = scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_LEVEL_VOCABULARY)
    write_token_store(_read_texts(spark, data_dir), path, tokenizer_path, STORE_END_ID)
    store = TokenStore.open(spark, path)
    tokens_df = store.fetch(store.documents(spark).select("doc_id", "copy"))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the held-out labels, then return each document's score and toxic spans."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "toxic_spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "lost_share",
        F.sha2("cleaned_text", 256).alias("cleaned_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text."""
    docs = _read_texts(spark, data_dir)
    codec = BytePairCodec.compile(docs, get_tokenizer_path(BYTE_LEVEL_VOCABULARY))
    return codec.round_trip(docs).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate line count and a checksum of the deduplicated text."""
    return deduplicate_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vector = quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0).toDF(
        "query_id", "vector"
    )
    return search_top_k(queries, vectors, NEIGHBOURS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the held-out documents, then predict each document's language."""
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed duplicate spans and a checksum of the deduplicated text."""
    removed_chars = F.coalesce(F.length("text"), F.lit(0)) - F.length("kept_text")
    return deduplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_removed_words",
        removed_chars.cast("bigint").alias("n_removed_chars"),
        "n_shared_words",
        "removed_spans",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
