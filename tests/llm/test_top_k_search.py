import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from costward.duckdb_sql import load_query_sql
from costward.llm import queries, sorted_access, top_k_search
from costward.llm.top_k_search import quantize, search_top_k
from costward.workspace import create_local_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import sort_rows, with_conflicting_columns


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("k", [1, 5, 400])
@pytest.mark.parametrize("spread", [0, 1, 20, 10**5, 10**9])
def test_sorted_access_is_exact_for_ties_and_large_values(monkeypatch, spread, k):
    monkeypatch.setattr(sorted_access, "_QUERIES_PER_READING", 35)
    vectors = np.random.default_rng(k).integers(-spread, spread + 1, (300, 6))
    ids = np.arange(len(vectors))
    batches = sorted_access.top_k(vectors[:40], ids[:40], vectors, ids, k)
    actual = np.hstack([np.stack(batch) for batch in batches])
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:40], rows, k)
    ]
    assert sort_rows(actual.T.tolist()) == sort_rows(expected)


def test_sorted_access_terminates_early_when_top_k_is_well_separated(monkeypatch):
    monkeypatch.setattr(sorted_access, "STRIDES", (0.01,))
    vectors = np.random.default_rng(0).integers(-5, 6, (1_000, 4))
    vectors[[7, 70]] = [[90, 80, 1, 95], [85, 85, 85, -2]]
    query = np.ones((1, 4), int)
    ids = np.arange(len(vectors))
    (actual,) = sorted_access.top_k(query, np.array([-1]), vectors, ids, 2)
    assert np.array(actual).tolist() == [[0, 0], [7, 70], [266, 253]]


def test_multi_block_search_matches_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK_CELLS", 60)
    monkeypatch.setattr(top_k_search, "VECTOR_BLOCK_CELLS", 200)
    valid_rows = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, (150, 4)).tolist())
    )
    valid_rows += [(200, []), (201, [9]), (202, [1] * 7), *[(203, [2, 2, 2, 2])] * 60]
    invalid_rows = [(None, [9] * 4), (300, None), (301, [9, None, 9, 9])]
    df = create_local_df(
        spark, valid_rows + invalid_rows, "vec_id bigint, vector array<int>"
    )
    vectors_df = with_conflicting_columns(df, ["score", "row", "query_id"])
    queries_df = df.filter("vec_id IS NULL OR vec_id > 120").toDF("query_id", "vector")
    expected = brute_force_top_k(valid_rows[121:154], valid_rows, 5)
    assert sort_rows(search_top_k(queries_df, vectors_df, 5).collect()) == sort_rows(
        expected
    )
    assert search_top_k(queries_df.limit(0), vectors_df, 5).collect() == []
    assert search_top_k(queries_df, vectors_df.limit(0), 5).collect() == []


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = create_local_df(
        spark, [[embedding] for embedding in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize(F.col("embedding"), 64)).collect()]
    assert actual == [[32, -1, 0], [], None, None, None, None]


def test_nearest_vectors_matches_reference_sql(spark, medium_dataset):
    query = queries.nearest_vectors
    assert_matches_sql(
        query(spark, medium_dataset), load_query_sql(query), medium_dataset
    )
