"""Matrix operations on fixed-length array columns, run in NumPy one Arrow batch at a time.

Equivalent column expressions would make Spark generate methods too large for the JVM to compile.
Callbacks receive each column as a matrix with one row per DataFrame row and NaN in place of null.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward import models

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(models)

MatrixFunction = Callable[..., np.ndarray]


def map_rows(func: MatrixFunction, *array_cols: Column | str) -> Column:
    """Apply ``func`` to each batch and return the resulting matrix rows as an array column."""

    @F.arrow_udf("array<double>")
    def apply(*columns: pa.Array) -> pa.Array:
        result = func(*map(_as_matrix, columns))
        offsets = np.arange(0, result.size + 1, result.shape[1])
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply(*array_cols)


def sum_batches(
    df: DataFrame, func: MatrixFunction, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``func`` over all batches of ``df``. Each task emits only its partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += func(*map(_as_matrix, batch.columns))
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    entries = (
        df.mapInArrow(sum_partition, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
    )
    total = np.zeros(shape)
    for entry, value in entries.collect():
        total.flat[entry] = value
    return total


def _as_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
