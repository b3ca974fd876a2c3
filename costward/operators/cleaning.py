"""The load and analysis cleaning pipelines for provider rows, and their individual steps.

Load cleaning fills only the chronic-condition percentages and flags by a fixed threshold, so it is
stateless and also works on a stream. Analysis cleaning fills all missing values and flags by the
table's own 99th percentile. Neither drops rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.functions.numbers import exceeds, finite, parse_number, truncate
from costward.operators.quantiles import exact_quantile
from costward.schema import (
    CORE_TYPES,
    HIGH_COST_QUANTILE,
    HIGH_COST_THRESHOLD,
    OUTLIER,
    PAYMENT,
    PERCENTAGES,
    SERVICES,
    STATE,
)


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Missing columns: {', '.join(columns)}")
        self.columns = list(columns)


def select_core(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the 13 core columns with their standard names and types.

    Source names are matched case-insensitively, and numbers stored as strings are parsed.
    """
    source_schema = {name.lower(): (name, dtype) for name, dtype in rows.dtypes}
    if missing := [name for name in CORE_TYPES if name not in source_schema]:
        raise MissingColumnsError(missing)

    def cast_column(name: str, target_type: str) -> Column:
        source_name, source_type = source_schema[name]
        if source_type == target_type:
            return F.col(source_name)
        if source_type == "string":
            return parse_number(F.col(source_name), target_type)
        return F.col(source_name).try_cast(target_type)

    return rows.select(
        *keep,
        *(cast_column(name, dtype).alias(name) for name, dtype in CORE_TYPES.items()),
    )


def null_if_missing(name: str, dtype: str) -> Column:
    """Return the column with NaN, infinities and empty strings replaced by null."""
    if dtype in ("double", "float"):
        return finite(name)
    if dtype == "string":
        return F.nullif(name, F.lit(""))
    return F.col(name)


def normalize(rows: DataFrame) -> DataFrame:
    """Replace NaN, infinities and empty states with null. Other empty strings are preserved."""
    return rows.withColumns(
        {
            name: null_if_missing(name, dtype)
            for name, dtype in rows.dtypes
            if dtype in ("double", "float") or name == STATE
        }
    )


def fill_with_zero(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill missing values with 0 ("0" for strings) in ``columns``, or all columns by default."""
    return rows.withColumns(
        {
            name: F.coalesce(null_if_missing(name, dtype), F.lit(0).cast(dtype))
            for name, dtype in rows.dtypes
            if columns is None or name in columns
        }
    )


def flag_above(
    rows: DataFrame, threshold: float | None = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Add the high-cost flag, true for payments strictly above ``threshold`` and never null."""
    return rows.withColumn(OUTLIER, exceeds(PAYMENT, threshold))


def flag_above_quantile(
    rows: DataFrame, quantile: float = HIGH_COST_QUANTILE
) -> DataFrame:
    """Add the high-cost flag, with the table's own exact payment quantile as the threshold."""
    return flag_above(rows, exact_quantile(rows, PAYMENT, quantile))


def clean_for_load(
    rows: DataFrame, keep: Sequence[str] = (), threshold: float = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Clean raw provider rows for the processed table, placing the ``keep`` columns first."""
    return (
        select_core(rows, keep)
        .transform(normalize)
        .fillna(0.0, subset=list(PERCENTAGES))
        .withColumn(SERVICES, truncate(SERVICES, "int"))
        .transform(flag_above, threshold)
    )


def clean_for_analysis(
    rows: DataFrame, quantile: float = HIGH_COST_QUANTILE
) -> DataFrame:
    """Zero-fill raw provider rows and flag those above a quantile of the filled payments."""
    return (
        select_core(rows)
        .transform(fill_with_zero)
        .withColumn(SERVICES, truncate(SERVICES, "bigint"))
        .transform(flag_above_quantile, quantile)
    )
