"""Helpers for adding computed columns to document DataFrames while preserving other columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from costward.llm.arrays import flatten_bytes
from costward.workspace import ship_package

# Maximum text processed in Python at a time, regardless of Spark's batch size.
# A larger document is processed as its own block.
BLOCK_BYTES = 2 * 2**20

BlockFunction = Callable[..., Sequence]


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def with_passthrough_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with all columns except ``input_cols`` aliased to avoid name collisions.

    Original names are restored afterwards, unless ``transform`` added a column with the same name.
    """
    original_names: dict[str, str] = {}
    for position, name in enumerate(df.columns):
        is_input = name.lower() in input_cols and name.lower() not in original_names
        original_names[name.lower() if is_input else f"_other_{position}"] = name
    result = transform(df.toDF(*original_names))
    added_cols = set(result.columns) - set(original_names)
    output_cols = [
        name
        for name in result.columns
        if original_names.get(name, "").lower() not in added_cols
    ]
    return result.select(
        *(F.col(name).alias(original_names.get(name, name)) for name in output_cols)
    )


def with_text_columns(
    docs: DataFrame,
    compute: BlockFunction,
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to Arrow arrays of whole texts."""

    def add_columns(df: DataFrame) -> DataFrame:
        return with_computed_columns(
            df, compute, schema_ddl, sanitized_text(), block_bytes=block_bytes
        )

    return with_passthrough_columns(docs, ["text"], add_columns)


def with_computed_columns(
    df: DataFrame,
    compute: BlockFunction,
    schema_ddl: str,
    text: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using an Arrow UDF.

    ``compute`` takes a block of each input column and returns one sequence per output column.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_text_blocks(batch.field(0), block_bytes):
                results = zip(compute(*batch[block].flatten()), fields)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    compute_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    computed = df.withColumn("_computed", compute_udf(F.struct(text, *extra_cols)))
    return computed.select(*df.columns, "_computed.*")


def iter_text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` with at most ``size`` bytes, or one oversized text."""
    offsets, start = flatten_bytes(texts)[1], 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        yield slice(start, start := max(end, start + 1))


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``, a hash that distinguishes different texts with the same ``doc_id``."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must be unique on ``doc_id`` and ``text_key``.

    The results are much smaller than the texts, so a shuffle hash join uses them as the build side
    and avoids sorting the texts.
    """
    joined = with_text_key(docs).join(
        results.hint("shuffle_hash"), ["doc_id", "text_key"], "left"
    )
    return joined.select(*docs.columns, *results.drop("doc_id", "text_key").columns)
