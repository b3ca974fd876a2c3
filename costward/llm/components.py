"""Distributed connected components using iterative graph contraction."""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.llm.arrays import splitmix64
from costward.workspace import materialize_as_table, ship_package

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to the ``root`` node of its component.

    Each iteration partitions the edges evenly and finds components within each partition. Every
    node is assigned its best-ranked root across partitions, and edges between different roots carry
    over to the next iteration. Ranks are reseeded each time, so even a long chain shrinks by a
    steady factor. No step needs all of a node's edges or a whole component in one task.
    """
    ship_package(edges.sparkSession)
    root_maps = []
    for seed in itertools.count():
        normalized = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize_as_table(normalized.filter("a != b").distinct())
        n_partitions = math.ceil(edges.count() / EDGES_PER_TASK)
        merge = functools.partial(_merge_locally, seed=seed)
        local_roots = _repartition_edges(edges, n_partitions).mapInArrow(
            merge, "node bigint, root bigint, rank bigint"
        )
        if not n_partitions:
            return functools.reduce(
                _propagate_roots, reversed(root_maps or [local_roots.drop("rank")])
            )
        local_roots = materialize_as_table(local_roots)
        best_roots = local_roots.groupBy("node").agg(
            F.min_by("root", "rank").alias("root")
        )
        root_maps.append(materialize_as_table(best_roots))
        edges = local_roots.filter("node != root").select("node", "root").toDF("a", "b")
        for endpoint in ("a", "b"):
            joined = edges.join(root_maps[-1].toDF(endpoint, "root"), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("root", endpoint)


def find_local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node id in the component of each node in ``range(size)``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _repartition_edges(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition edges evenly, as input splits are sized by compressed bytes, not row count."""
    return (
        edges.repartition(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.coalesce(1)
    )


def _merge_locally(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if pairs:
        endpoints = np.concatenate(pairs).ravel()
        ranks, first_idx, local_ids = np.unique(
            splitmix64(endpoints, seed).view(np.int64), True, True
        )
        roots = find_local_roots(local_ids[0::2], local_ids[1::2], len(ranks))
        nodes = endpoints[first_idx]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _propagate_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Update an earlier iteration's roots with the assignments from later iterations."""
    joined = earlier.join(later.toDF("root", "last_root"), "root", "left")
    root = F.coalesce("last_root", "root").alias("root")
    return materialize_as_table(joined.select("node", root))
