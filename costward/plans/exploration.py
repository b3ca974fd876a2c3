"""Exploratory analysis: profile the raw table, fill missing values with zero, rank, export CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.money import format_currency
from costward.operators.cleaning import clean_for_analysis, fill_with_zero, select_core
from costward.operators.profiling import (
    count_missing,
    describe,
    preview,
    schema_profile,
)
from costward.operators.quantiles import exact_quantiles
from costward.operators.summaries import top_by_mean, with_position
from costward.schema import (
    BENEFICIARIES,
    CORE_COLUMNS,
    HIGH_COST_QUANTILE,
    NPI,
    PAYMENT,
    SERVICES,
    SPECIALTY,
    YEAR,
)
from costward.sources.csv_files import read_csv, write_csv
from costward.sources.dataset import PROVIDER_RAW, read_table
from costward.workspace import materialize_as_table

_PROFILED_COLUMNS = (PAYMENT, BENEFICIARIES, SERVICES)


def run_clean_export(
    spark: SparkSession, source_path: str, export_path: str, multiline: bool = True
) -> DataFrame:
    """Clean the provider CSV at ``source_path`` for analysis and overwrite ``export_path``.

    The source may have extra columns, in any order; a missing core column is an error. Returns
    the rows read back from the exported CSV.
    """
    core = select_core(read_csv(spark, source_path, CORE_COLUMNS, multiline=multiline))
    # Computing the cutoff takes two passes over the payments; materialize to parse the CSV once.
    cleaned = clean_for_analysis(materialize_as_table(core))
    write_csv(cleaned, export_path)
    return read_csv(spark, export_path).select(
        *(F.col(name).cast(dtype) for name, dtype in cleaned.dtypes)
    )


def profile_csv(
    spark: SparkSession, source_path: str, multiline: bool = True
) -> dict[str, DataFrame]:
    """Profile a provider CSV and return small summary DataFrames keyed by title."""
    csv_df = read_csv(spark, source_path, infer_types=True, multiline=multiline)
    raw = materialize_as_table(csv_df)
    core = select_core(raw)
    filled = fill_with_zero(core)
    return {
        "Columns": schema_profile(raw),
        "First rows": preview(csv_df),
        "Missing values": count_missing(core),
        "Measures, with gaps as zero": describe(filled, _PROFILED_COLUMNS),
        "High-cost cutoff": high_cost_cutoff(filled),
        "Specialties by mean payment": top_specialties_by_mean(filled),
    }


def high_cost_cutoff(df: DataFrame) -> DataFrame:
    """Return one row with the exact 99th percentile of payment and the row count above it."""
    # The global aggregation ensures that empty input still yields one row of zeros and nulls.
    return exact_quantiles(df, PAYMENT, [HIGH_COST_QUANTILE]).agg(
        F.coalesce(F.max("value_count"), F.lit(0)).alias("row_count"),
        F.max("quantile_value").alias("p99_payment"),
        format_currency(F.max("quantile_value")).alias("p99_text"),
        F.coalesce(F.max("count_above"), F.lit(0)).alias("outlier_count"),
    )


def top_specialties_by_mean(df: DataFrame) -> DataFrame:
    """Return the top ten specialties by unrounded mean payment, also formatted as currency."""
    mean_text = format_currency("mean_payment").alias("mean_payment_text")
    ranked = with_position(top_by_mean(df, SPECIALTY), "mean_payment", SPECIALTY)
    return ranked.select("position", SPECIALTY, "mean_payment", mean_text)


def table_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw provider table's shape, column names and data types."""
    return schema_profile(read_table(spark, data_dir, PROVIDER_RAW))


def provider_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows by provider ID, breaking ties deterministically."""
    raw = read_table(spark, data_dir, PROVIDER_RAW)
    return preview(raw, order_by=list(dict.fromkeys([NPI, YEAR, *raw.columns])))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each core column before cleaning."""
    return count_missing(select_core(read_table(spark, data_dir, PROVIDER_RAW)))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for zero-filled payments, beneficiaries and services."""
    return describe(_read_zero_filled(spark, data_dir), _PROFILED_COLUMNS)


def payment_p99_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 99th percentile of zero-filled payments and the row count above it."""
    return high_cost_cutoff(_read_zero_filled(spark, data_dir))


def exploratory_top_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties by mean zero-filled payment, also formatted as currency."""
    return top_specialties_by_mean(_read_zero_filled(spark, data_dir))


def _read_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_with_zero(
        read_table(spark, data_dir, PROVIDER_RAW).select(SPECIALTY, *_PROFILED_COLUMNS)
    )
