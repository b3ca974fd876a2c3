"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, updating ``text`` and ``n_chars`` where text was removed. Nulls, duplicate rows and extra
columns are handled as documented by each stage's operator. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.llm.frames import with_passthrough_columns
from costward.llm.learning import is_held_out
from costward.llm.line_dedup import deduplicate_lines
from costward.llm.packing import tokenize_and_split, pack_pieces
from costward.llm.queries import BYTE_LEVEL_VOCABULARY, PACKING_END_ID
from costward.llm.simhash import drop_near_duplicates
from costward.llm.substring_dedup import deduplicate_substrings
from costward.llm.tokenizing import get_tokenizer_path
from costward.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from costward.sources.dataset import read_table
from costward.workspace import releasing_intermediates, scratch_folder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model fit on the dataset's labels. Null text scores as empty."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)

    def keep_non_toxic(df: DataFrame) -> DataFrame:
        return (
            score_toxicity(df, model)
            .filter(F.col("score") < TOXICITY_THRESHOLD)
            .select(*df.columns)
        )

    return with_passthrough_columns(docs, ["text"], keep_non_toxic)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document. All rows are kept, even if left empty."""
    return _apply_text_cleaner(docs, deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings that occurred earlier. All rows are kept, even if left empty."""
    return _apply_text_cleaner(docs, deduplicate_substrings)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, checksum and packed position.

    Use ``costward.llm.packing.assemble_sequences`` to combine these into one row per sequence.
    """
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(BYTE_LEVEL_VOCABULARY), PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with releasing_intermediates():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _apply_text_cleaner(
    docs: DataFrame, cleaner: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update ``text`` and ``n_chars`` where ``cleaner`` shortens the text. Null text stays null."""

    def update_text(df: DataFrame) -> DataFrame:
        is_shortened = F.col("kept_text") != F.col("text")
        new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
        updated_columns = {
            name: F.when(is_shortened, new_values[name].try_cast(dtype)).otherwise(
                F.col(name)
            )
            for name, dtype in df.dtypes
            if name in new_values
        }
        return cleaner(df).withColumns(updated_columns).select(*df.columns)

    return with_passthrough_columns(docs, ["doc_id", "text", "n_chars"], update_text)
