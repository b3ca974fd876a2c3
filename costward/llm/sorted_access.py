"""Per-task top-k inner product search using No Random Access (Fagin, Lotem and Naor, 2001).

Each dimension has a list of candidates sorted by descending absolute value. This order works for
queries of any sign, so queries share a scan of the lists in a few large steps. An unread component
is no larger in magnitude than the next entry in its list, which gives lower and upper bounds for
each score. A query stops early once no other candidate can reach its k-th best lower bound.
"""

import math
from collections.abc import Iterator

import numpy as np

# Cumulative fractions of each list to scan before checking the score bounds.
STRIDES = (1 / 4, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)
_QUERIES_PER_READING = 2_048
_QUERY_BATCH_SIZE = 32


def top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, their top-k vector indices and the exact scores.

    Vectors with the same id as the query are excluded. Ties are broken by lowest vector index.
    """
    queries = queries.astype(_select_exact_dtype(queries, vectors))
    for start in range(0, len(queries), _QUERIES_PER_READING):
        batch = slice(start, start + _QUERIES_PER_READING)
        for rows, neighbours, scores in _scan_sorted_lists(
            queries[batch], query_ids[batch], vectors, ids, k
        ):
            yield start + rows, neighbours, scores


def _scan_sorted_lists(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    sorted_lists = _SortedLists(vectors, queries.dtype)
    # Each batch holds the indices of its active queries and of the candidates not yet pruned.
    batches = [
        (
            np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries))),
            np.arange(len(vectors)),
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    for fraction in STRIDES:
        seen, unread_bounds = sorted_lists.read_to(math.ceil(fraction * len(vectors)))
        pending = []
        for active, candidates in batches:
            partial_scores = queries[active] @ _rows(seen, candidates).T
            partial_scores[query_ids[active, None] == ids[candidates]] = -np.inf
            max_error = np.abs(queries[active]) @ _rows(unread_bounds, candidates).T
            kth = max(len(candidates) - k, 0)
            threshold = np.partition(partial_scores - max_error, kth, axis=1)[
                :, kth, None
            ]
            is_viable = (partial_scores + max_error >= threshold) & (
                partial_scores != -np.inf
            )
            # With ties, more than k candidates can remain, so also stop once their bounds converge.
            done = (is_viable.sum(axis=1) <= k) | ~(is_viable & (max_error > 0)).any(
                axis=1
            )
            if done.any():
                yield _finalize_top_k(
                    queries, vectors, active[done], candidates, is_viable[done], k
                )
            if not done.all():
                pending.append(
                    (active[~done], candidates[is_viable[~done].any(axis=0)])
                )
        if not (batches := pending):
            return


class _SortedLists:
    def __init__(self, vectors: np.ndarray, dtype: np.dtype):
        self._candidates = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._candidates, axis=0).astype(
            dtype
        )
        self._seen = np.zeros(vectors.shape, dtype)
        self._is_unread = np.ones(vectors.shape, bool)
        self._depth = 0

    def read_to(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan to ``depth`` and return the components seen and magnitude bounds for the rest."""
        stride, self._depth = slice(self._depth, depth), depth
        np.put_along_axis(
            self._seen, self._candidates[stride], self._values[stride], axis=0
        )
        np.put_along_axis(self._is_unread, self._candidates[stride], False, axis=0)
        frontier = np.abs(self._values[min(depth, len(self._values) - 1)])
        return self._seen, self._is_unread * frontier


def _finalize_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    candidates: np.ndarray,
    is_viable: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute exact scores for the remaining candidates of finished queries and break ties."""
    is_selected = is_viable.any(axis=0)
    selected = candidates[is_selected]
    is_viable = is_viable[:, is_selected]
    scores = queries[query_indices] @ vectors[selected].astype(queries.dtype).T
    top_indices = np.argsort(
        np.where(is_viable, -scores, np.inf), axis=1, kind="stable"
    )[:, :k]
    rows, ranks = np.nonzero(np.take_along_axis(is_viable, top_indices, axis=1))
    columns = top_indices[rows, ranks]
    return (
        query_indices[rows],
        selected[columns],
        scores[rows, columns].astype(np.int64),
    )


def _rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix if len(indices) == len(matrix) else matrix[indices]


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every possible score bound exactly."""
    max_l1_norm = np.abs(queries.astype(float)).sum(axis=1).max(initial=0)
    max_bound = 2 * max_l1_norm * np.abs(vectors.astype(float)).max(initial=0)
    return (
        np.float32 if max_bound < 2**24 else np.float64 if max_bound < 2**53 else object
    )
