"""Deduplicate lines such as menus and footers across documents, keeping them only in the first.

For incremental updates, maintain a :class:`LineIndex`: insert the ``line_keys`` of new documents,
delete removed documents, and pass the index to ``deduplicate_lines``. Deleting a document transfers
ownership of each shared line to the next document that contains it, so any dropped line can be
restored from the original texts.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.llm.frames import (
    join_document_results,
    with_passthrough_columns,
    sanitized_text,
    with_computed_columns,
    with_text_columns,
    with_text_key,
)
from costward.llm.line_index import LineIndex
from costward.workspace import materialize_as_table

MIN_KEY_LENGTH = 10


def line_keys(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``key`` and ``line_numbers`` per document and line key.

    Text is split on line feeds. A key is the 128-bit digest of a line after ASCII lowercasing and
    whitespace trimming. Lines left with fewer than ``min_length`` code points are skipped.
    """

    def extract_keys(text: bytes) -> list[tuple[bytes, list[int]]]:
        line_numbers_by_key: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            line = line.strip()
            if len(line) >= 4 * min_length or len(line.decode()) >= min_length:
                line_numbers_by_key.setdefault(xxhash.xxh3_128_digest(line), []).append(
                    line_number
                )
        return list(line_numbers_by_key.items())

    keyed_docs = with_text_columns(
        docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()),
        lambda texts: [list(map(extract_keys, texts.cast(pa.binary()).to_pylist()))],
        "keys array<struct<key binary, line_numbers array<int>>>",
    )
    return with_text_key(keyed_docs).select("doc_id", "text_key", F.inline("keys"))


def deduplicate_lines(
    docs: DataFrame, index: LineIndex | None = None, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, which omits lines owned by other documents.

    When several documents in ``index`` share a key, the smallest ``doc_id`` owns it and its lines
    are dropped from all other documents. By default, the index is built from ``docs``.

    Null or empty text counts as one empty line. Rows with the same id count as one document, but
    each gets the result for its own text. Rows with a null id are not indexed and keep all their
    lines. Empty input gives empty output. Texts are shuffled once, to join dropped line numbers.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        keys = materialize_as_table(line_keys(df, min_length))
        # Materialize so that AQE can split join partitions skewed by a hot key.
        shared_keys = materialize_as_table(
            (index or LineIndex.build(keys)).shared_keys(keys)
        )
        dropped = (
            keys.join(shared_keys, "key")
            .filter("doc_id != owner")
            .groupBy("doc_id", "text_key")
            .agg(F.flatten(F.collect_set("line_numbers")).alias("dropped"))
        )
        joined = join_document_results(df, dropped)
        schema_ddl = "n_lines bigint, n_dropped bigint, kept_text string"
        deduplicated = with_computed_columns(
            joined, _drop_lines, schema_ddl, sanitized_text(), F.col("dropped")
        )
        return deduplicated.drop("dropped")

    return with_passthrough_columns(docs, ["doc_id", "text"], deduplicate)


def _drop_lines(
    texts: pa.Array, dropped: pa.Array
) -> tuple[list[int], list[int], list[bytes]]:
    n_lines, n_dropped, kept_texts = [], [], []
    for text, line_numbers in zip(
        texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()
    ):
        to_drop = set(line_numbers or ())
        n_lines.append(text.count(b"\n") + 1)
        n_dropped.append(len(to_drop))
        if to_drop:
            text = b"\n".join(
                line for i, line in enumerate(text.split(b"\n")) if i not in to_drop
            )
        kept_texts.append(text)
    return n_lines, n_dropped, kept_texts
