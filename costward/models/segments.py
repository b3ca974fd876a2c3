"""Cluster providers into segments by cost, volume and chronic-condition mix.

From a cold start k-means needs dozens of passes, so the centres are initialised on a grid
aggregation of the rows. Lloyd's algorithm then runs on the full data until it converges.

That can still take dozens of passes, and two optimisations keep them cheap without changing the
result. Rows are packed into blocks once, since converting them to NumPy costs more than the
arithmetic. Rows that cannot change segment in the next passes are compacted into a weighted mean.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.operators.cleaning import fill_with_zero
from costward.schema import BENEFICIARIES, NPI, PAYMENT, PERCENTAGES, SERVICES, YEAR
from costward.sources.dataset import read_providers
from costward.workspace import (
    materialize,
    materialize_as_table,
    releasing_intermediates,
    ship_package,
)

SEGMENT_COUNT = 8
# K-means has converged when a pass reassigns at most this fraction of the rows.
CONVERGENCE_THRESHOLD = 0.002
_VOLUME_COLUMNS = (PAYMENT, BENEFICIARIES, SERVICES)
# Initialisation grid cell widths in standard deviations, tried in order until enough cells result.
_CELL_WIDTHS = (1.0, 2.0**-2, 2.0**-8, 2.0**-50)
_MIN_CELLS_PER_SEGMENT = 100
_COPIES_PER_CELL = 5
# Centres tend to keep their direction, so compaction extrapolates them this many steps ahead.
_LOOKAHEAD_STEPS = 3


def with_segments(
    df: DataFrame, features: Sequence[Column], count: int = SEGMENT_COUNT, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on the standardised, non-null ``features``."""
    stat_exprs = [
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features
    ]
    row_count, *statistics = df.agg(F.count("*"), *stat_exprs).first()
    if row_count == 0:
        return df.withColumn("segment", F.lit(0))
    ship_package(df.sparkSession)
    scaled_features = [
        ((feature - mean) / stddev if has_variance else F.lit(0.0)).alias(f"x{index}")
        for index, (feature, (mean, stddev, has_variance)) in enumerate(
            zip(features, statistics)
        )
    ]
    with releasing_intermediates():
        points = materialize_as_table(df.select(*scaled_features))
        cells = _aggregate_to_grid(points, row_count, count * _MIN_CELLS_PER_SEGMENT)
        initial_centres = (
            KMeans(k=count, seed=seed, tol=0.02, weightCol="weight")
            .fit(cells)
            .clusterCenters()
        )
        centres = _run_kmeans(
            points, np.array(initial_centres), CONVERGENCE_THRESHOLD * row_count
        )
    assign_segment = F.arrow_udf(
        lambda batch: pa.array(
            _find_nearest_centres(_to_feature_matrix(batch.flatten()), centres)
        ),
        "bigint",
    )
    return df.withColumn(
        "segment", assign_segment(F.struct(*scaled_features)).cast("int")
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row with a positive payment and volumes to one of eight segments.

    The features are the logarithms of payment, beneficiaries and services, plus the four
    zero-filled percentages. Segment IDs are arbitrary.
    """
    active_df = read_providers(spark, data_dir).select(
        NPI, YEAR, *_VOLUME_COLUMNS, *PERCENTAGES
    )
    for volume_col in _VOLUME_COLUMNS:
        active_df = active_df.filter(F.col(volume_col) > 0)
    features = [*map(F.log, _VOLUME_COLUMNS), *map(F.col, PERCENTAGES)]
    return with_segments(fill_with_zero(active_df, PERCENTAGES), features)


def _aggregate_to_grid(points: DataFrame, row_count: int, min_cells: int) -> DataFrame:
    centroid = array_to_vector(F.array(*map(F.avg, points.columns))).alias("features")
    for width in _CELL_WIDTHS:
        grid = points.groupBy(*(F.rint(F.col(name) / width) for name in points.columns))
        summary = grid.agg(centroid, F.count("*").alias("weight"))
        cells = materialize(summary.select("features", "weight"))
        if (cell_count := cells.count()) >= min_cells:
            break
    # Spark ignores weights when choosing initial centres, which would favour sparse outlier cells.
    # To compensate, split each dense cell into several copies that share its weight.
    num_copies = F.ceil(F.col("weight") * _COPIES_PER_CELL * cell_count / row_count)
    weights = F.array_repeat(F.col("weight") / num_copies, num_copies.cast("int"))
    return cells.select("features", F.explode(weights).alias("weight"))


def _run_kmeans(
    points: DataFrame, initial_centres: np.ndarray, max_reassigned: float
) -> np.ndarray:
    """Run Lloyd's algorithm until at most ``max_reassigned`` rows move. It always converges."""
    blocks = _pack_blocks(points)
    prev_centres, (centres, _) = initial_centres, _segment_means(
        blocks, initial_centres, None
    )
    while True:
        shifts = _centre_shifts(prev_centres, centres)
        projected_centres = centres + _LOOKAHEAD_STEPS * (centres - prev_centres)
        # The radius also covers the previous centres, which are needed to count reassignments.
        reach = (_LOOKAHEAD_STEPS + 1) * shifts + shifts.mean() / 2
        with releasing_intermediates():
            compacted = _compact_blocks(blocks, projected_centres, reach)
            while True:
                means, num_reassigned = _segment_means(compacted, centres, prev_centres)
                if num_reassigned <= max_reassigned:
                    return centres
                prev_centres, centres = centres, means
                # Recompact if a centre leaves its radius, which invalidates the compaction, or if
                # smaller shifts allow a tighter radius.
                out_of_bounds = (
                    _centre_shifts(projected_centres, centres) >= reach
                ).any()
                if (
                    out_of_bounds
                    or _centre_shifts(prev_centres, centres).max() < shifts.max() / 3
                ):
                    break


def _pack_blocks(points: DataFrame) -> DataFrame:
    """Serialise each Arrow batch of ``points`` into one binary row, giving every point weight 1."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _block(np.ones(len(batch)), _to_feature_matrix(batch.columns))

    return materialize(points.mapInArrow(pack_partition, "block binary"))


def _compact_blocks(
    blocks: DataFrame, centres: np.ndarray, reach: np.ndarray
) -> DataFrame:
    """Compact blocks, preserving segment means while each centre stays within radius ``reach``.

    A point's assignment is stable if every other centre is farther than its own by more than the
    sum of their radii. Segments are convex, so the mean of a segment's stable points is also
    stable and replaces them, carrying their total weight.
    """
    num_segments, num_features = centres.shape

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for weights, points in _unpack_blocks(batches, num_features):
            distances = np.sqrt(_squared_distances(points, centres))
            upper_bound = (distances + reach[:, None]).min(axis=0)
            near_boundary = (distances - reach[:, None] <= upper_bound).sum(axis=0) > 1
            totals = _segment_totals(
                distances.argmin(axis=0), weights * ~near_boundary, points, num_segments
            )
            totals = totals[:, totals[0] > 0]
            yield _block(
                np.hstack([weights[near_boundary], totals[0]]),
                np.hstack([points[:, near_boundary], totals[1:] / totals[0]]),
            )

    return materialize(blocks.mapInArrow(compact_partition, blocks.schema))


def _segment_means(
    blocks: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None
) -> tuple[np.ndarray, int]:
    """Compute segment means and count the rows reassigned since ``prev_centres``, in one pass."""
    num_segments, num_features = centres.shape
    names = [
        "segment",
        "moved",
        "rows",
        *(f"x{index}" for index in range(num_features)),
    ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reassigned = np.zeros(num_segments)
        totals = np.zeros((1 + num_features, num_segments))
        for weights, points in _unpack_blocks(batches, num_features):
            segments = _find_nearest_centres(points, centres)
            is_reassigned = segments != (
                -1
                if prev_centres is None
                else _find_nearest_centres(points, prev_centres)
            )
            reassigned += np.bincount(segments, weights * is_reassigned, num_segments)
            totals += _segment_totals(segments, weights, points, num_segments)
        yield pa.record_batch(
            [np.arange(num_segments, dtype=float), reassigned, *totals], names
        )

    partial_sums = blocks.mapInArrow(
        sum_partition, ", ".join(f"{name} double" for name in names)
    )
    means, total_reassigned = centres.copy(), 0
    for segment, reassigned, row_count, *sums in (
        partial_sums.groupBy("segment").sum(*names[1:]).collect()
    ):
        total_reassigned += int(reassigned)
        if row_count:
            means[int(segment)] = np.array(sums) / row_count
    return means, total_reassigned


def _block(weights: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [np.vstack([weights, points]).tobytes()]})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], num_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the weights and points of each block."""
    for batch in batches:
        for block in batch["block"]:
            values = np.frombuffer(block.as_buffer()).reshape(1 + num_features, -1)
            yield values[0], values[1:]


def _to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns into a (features, points) matrix so that NumPy vectorises along long rows."""
    return np.stack([column.to_numpy() for column in columns])


def _segment_totals(
    segments: np.ndarray, weights: np.ndarray, points: np.ndarray, count: int
) -> np.ndarray:
    """Return one column per segment: its total weight, then the weighted sum of each feature."""
    addends = [weights, *(weights * points)]
    return np.array([np.bincount(segments, values, count) for values in addends])


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(centres), points.shape[1]))
    diffs = np.empty_like(distances)
    for point_coords, centre_coords in zip(points, centres.T):
        np.subtract(point_coords, centre_coords[:, None], out=diffs)
        distances += np.square(diffs, out=diffs)
    return distances


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centres).argmin(axis=0)


def _centre_shifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance each centre has moved."""
    return np.linalg.norm(after - before, axis=1)
