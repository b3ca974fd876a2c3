"""Decompose payments into multiplicative state and specialty factors.

The factors make fitted and actual payment totals match in every state and specialty, which is the
maximum-likelihood fit of a Poisson log-linear model. Given one dimension's factors, the other's
follow by division, so Newton's method runs on the lower-cardinality dimension. Spark aggregates the
cells in each iteration, and only a matrix over that dimension's levels is collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.operators.joins import Lookup
from costward.schema import PAYMENT, SPECIALTY, STATE
from costward.workspace import materialize, create_local_df

# Maximum cardinality of the smaller dimension, which limits its matrix to 128 MiB.
MAX_LEVELS = 4096
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500
_COLUMN_BATCH_SIZE = 512
_SCOPES = {STATE: "state", SPECIALTY: "specialty"}
_RESULT_SCHEMA = (
    "scope string, group_value string, provider_count bigint, factor double"
)


def cost_factors(providers: DataFrame) -> DataFrame:
    """Return ``scope``, ``group_value``, row count and ``factor`` for each state and specialty.

    Payments must be positive. Within each connected component of states linked by shared
    specialties, the state factors have a row-weighted mean of 1. A specialty's factor is thus its
    payment in an average state. Raises ``ArithmeticError`` if the fit does not converge, and
    ``ValueError`` if both dimensions have more than ``MAX_LEVELS`` levels.
    """
    spark = providers.sparkSession
    aggregates = [F.count("*").alias("rows"), F.sum(PAYMENT).alias("paid")]
    cells = materialize(providers.groupBy(STATE, SPECIALTY).agg(*aggregates))
    levels = {
        key: cells.groupBy(key).agg(F.sum("rows")).take(MAX_LEVELS + 1)
        for key in _SCOPES
    }
    small_dim, large_dim = sorted(levels, key=lambda key: len(levels[key]))
    if len(levels[small_dim]) > MAX_LEVELS:
        raise ValueError(f"There are over {MAX_LEVELS} states and as many specialties")
    if not levels[small_dim]:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    names, row_counts = zip(*levels[small_dim])
    level_ids = create_local_df(
        spark, list(enumerate(names)), f"level int, {small_dim} string"
    )
    indexed_cells = Lookup(level_ids, [small_dim]).attach_to(cells)
    cell_list = F.collect_list(F.struct("level", "rows", "paid")).alias("cells")
    sparse_columns = materialize(
        indexed_cells.groupBy(large_dim).agg(cell_list).select("cells")
    )
    factors, component_roots = _fit_factors(sparse_columns, len(names))

    solved = create_local_df(
        spark,
        list(zip(names, component_roots.tolist(), row_counts, factors.tolist())),
        f"{small_dim} string, linked_set bigint, provider_count bigint, factor double",
    )
    with_factors = Lookup(solved.drop("provider_count"), [small_dim]).attach_to(cells)
    derived = with_factors.groupBy(large_dim, "linked_set").agg(
        F.sum("rows").alias("provider_count"),
        (F.sum("paid") / F.sum(F.col("rows") * F.col("factor"))).alias("factor"),
    )
    return _normalize_factors({small_dim: solved, large_dim: derived})


def _fit_factors(sparse_columns: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's fitted factor and the root of its connected component.

    Convergence is tested on the Newton step size rather than the residuals. When levels are linked
    only by small payments, the residuals can be near zero far from the solution.
    """
    factors = np.ones(size)
    for _ in range(_MAX_ITERATIONS):
        flow, coupling = _pair_sums(sparse_columns, factors)
        totals = flow.sum(axis=1)
        fitted = flow.sum(axis=0)
        if np.abs(np.log(totals / fitted)).max() > 1:
            factors *= totals / fitted
            continue
        # Only ratios within a component are identifiable, so each root's factor is held fixed.
        roots = _find_component_roots(coupling > 0, totals)
        is_free = roots != np.arange(size)
        np.fill_diagonal(coupling, 0.0)
        hessian = np.diag(coupling.sum(axis=1)) - coupling
        # Subtract pairwise so rounding errors from large payments cancel instead of accumulating.
        gradient = np.array([math.fsum(row) for row in flow - flow.T])
        step = np.zeros(size)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        if (step_range := np.ptp(step)) < _TOLERANCE:
            return factors * np.exp(step), roots
        # This damping ensures every step increases the likelihood (Sun and Tran-Dinh, 2019).
        factors *= np.exp(step * math.log1p(step_range) / step_range)
    raise ArithmeticError("The cost factors did not converge")


def _pair_sums(sparse_columns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Sum level i's actual and fitted payments, weighted by level j's fitted share per column."""
    size = len(factors)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flow, coupling = np.zeros((2, size, size))
        for batch in batches:
            for start in range(0, len(batch), _COLUMN_BATCH_SIZE):
                block = batch["cells"].slice(start, _COLUMN_BATCH_SIZE)
                level, row_counts, amounts = (
                    field.to_numpy() for field in block.flatten().flatten()
                )
                column = np.arange(len(block)).repeat(block.value_lengths())
                shares, payments = np.zeros((2, size, len(block)))
                shares[level, column], payments[level, column] = (
                    row_counts * factors[level],
                    amounts,
                )
                shares /= shares.sum(axis=0)
                flow += payments @ shares.T
                coupling += shares * payments.sum(axis=0) @ shares.T
        i, j = np.nonzero(flow + coupling)
        yield pa.record_batch(
            {"i": i, "j": j, "flow": flow[i, j], "coupling": coupling[i, j]}
        )

    partial_sums = sparse_columns.mapInArrow(
        sum_partition, "i bigint, j bigint, flow double, coupling double"
    )
    i, j, *sums = (
        partial_sums.groupBy("i", "j").sum("flow", "coupling").toArrow().columns
    )
    matrices = np.zeros((2, size, size))
    matrices[:, i.to_numpy(), j.to_numpy()] = sums
    return matrices


def _find_component_roots(adjacency: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Map each level to the level with the highest total payment in its connected component."""
    roots = np.full(len(totals), -1)
    for root in np.argsort(-totals):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _normalize_factors(factors_by_dim: dict[str, DataFrame]) -> DataFrame:
    mean_factor = F.sum(F.col("factor") * F.col("provider_count")) / F.sum(
        "provider_count"
    )
    means = factors_by_dim[STATE].groupBy("linked_set").agg(mean_factor.alias("scale"))
    scales = Lookup(means, ["linked_set"])
    states, specialties = (
        scales.attach_to(factors_by_dim[key]).select(
            F.lit(_SCOPES[key]).alias("scope"),
            F.col(key).alias("group_value"),
            "provider_count",
            (F.col("factor") * F.col("scale") ** power).alias("factor"),
        )
        for key, power in [(STATE, -1), (SPECIALTY, 1)]
    )
    return states.unionByName(specialties)
