"""Data profiling for any table: shape, schema, missing values and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.functions.numbers import finite
from costward.functions.reshape import unpivot_cases
from costward.operators.cleaning import null_if_missing
from costward.operators.quantiles import quantile_columns

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``position``, name and type, plus the table's shape."""
    column_metadata = {
        position: {"column_name": F.lit(name.lower()), "data_type": F.lit(dtype)}
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    }
    return shape(df).select(
        unpivot_cases("position", column_metadata), "row_count", "column_count"
    )


def preview(df: DataFrame, limit: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, or in read order if it is empty."""
    ordered = df.orderBy(*map(F.asc_nulls_last, order_by)) if order_by else df
    return ordered.limit(limit)


def count_missing(df: DataFrame) -> DataFrame:
    """Return one row per column with ``n_null``, its null, NaN, infinite or empty value count."""
    counts = df.agg(
        *(
            F.count_if(null_if_missing(name, dtype).isNull()).alias(name)
            for name, dtype in df.dtypes
        )
    )
    return counts.unpivot([], df.columns, "column_name", "n_null")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Only finite values are included. ``DataFrame.summary`` is not used because it approximates
    quartiles, does not interpolate them and returns strings.
    """
    numeric_df = df.select(
        *(finite(F.col(name).cast("double")).alias(name) for name in columns)
    )
    statistics = {
        name: {
            "value_count": F.count(name),
            "mean_value": F.avg(name),
            "std_value": F.stddev_samp(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }
        for name in columns
    }
    unpivoted = numeric_df.unpivot([], list(columns), "column_name", "value")
    quartiles = quantile_columns(unpivoted, "value", _QUARTILES, ["column_name"]).drop(
        "value_count"
    )
    moment_columns = ["value_count", "mean_value", "std_value"]
    return (
        numeric_df.agg(unpivot_cases("column_name", statistics))
        .join(quartiles, "column_name", "left")
        .select("column_name", *moment_columns, "min_value", *_QUARTILES, "max_value")
    )
