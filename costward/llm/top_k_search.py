"""Exact top-k search by integer inner product, for any number of queries and vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.llm.sorted_access import top_k
from costward.workspace import materialize_as_table, ship_package

# Approximate maximum number of query and vector components per task.
QUERY_BLOCK_CELLS = 2**21
VECTOR_BLOCK_CELLS = 2**20


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x); return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``query_id`` and ``vectors`` has ``vec_id``, each with an integer ``vector``.
    Each pair of query and vector blocks is searched in a task of bounded size, which runs
    :func:`costward.llm.sorted_access.top_k`. Only each block's top k per query are shuffled.

    Ties go to the smaller ``vec_id``, and self-matches by id are excluded. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded. Duplicate vectors are ranked
    separately; queries are deduplicated. A score that overflows 64 bits raises an error. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    ship_package(vectors.sparkSession)
    queries_df = (
        _filter_valid_vectors(queries, "query_id")
        .distinct()
        .withColumn("query_key", F.xxhash64("vector"))
    )
    vectors_df, n_vector_blocks = _assign_blocks(
        _filter_valid_vectors(vectors, "vec_id"), "column", VECTOR_BLOCK_CELLS
    )
    min_query_blocks = (
        vectors.sparkSession.sparkContext.defaultParallelism / n_vector_blocks
    )
    queries_df, n_query_blocks = _assign_blocks(
        queries_df, "row", QUERY_BLOCK_CELLS, fewest=min_query_blocks
    )
    left = queries_df.withColumn("column", _explode_block_ids(n_vector_blocks)).groupBy(
        "row", "column"
    )
    right = vectors_df.withColumn("row", _explode_block_ids(n_query_blocks)).groupBy(
        "row", "column"
    )
    candidates_df = left.cogroup(right).applyInArrow(
        lambda query_block, vector_block: _search_tile(query_block, vector_block, k),
        "query_id bigint, query_key bigint, vec_id bigint, score bigint",
    )
    window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = candidates_df.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    typed_df = df.select(
        F.col(key).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col(key).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(
    df: DataFrame, name: str, block_cells: int, fewest: float = 1
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by hashing a materialized row id, so duplicates do not cause skew."""
    materialized_df = materialize_as_table(
        df.withColumn("row_id", F.monotonically_increasing_id())
    )
    n_cells = materialized_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    n_blocks = math.ceil(max(n_cells / block_cells, fewest))
    block_id = F.pmod(F.xxhash64("row_id"), F.lit(n_blocks)).cast("int")
    return materialized_df.withColumn(name, block_id).drop("row_id"), n_blocks


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(vectors):
        query_matrix = _to_matrix(queries)
        vector_matrix = _to_matrix(vectors)
        dim = min(query_matrix.shape[1], vector_matrix.shape[1])
        query_ids = queries["query_id"].to_numpy()
        vec_ids = vectors["vec_id"].to_numpy()
        results += map(
            np.stack,
            top_k(query_matrix[:, :dim], query_ids, vector_matrix[:, :dim], vec_ids, k),
        )
    query_indices, vector_indices, scores = np.hstack(results)
    hits = queries.select(["query_id", "query_key"]).take(query_indices)
    return hits.append_column(
        "vec_id", vectors["vec_id"].take(vector_indices)
    ).append_column("score", [scores])


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
