"""Checks on accepted uploads: shape, data types, header drift, malformed lines and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.csv_text import csv_fields, format_csv_line
from costward.functions.money import MoneySum
from costward.functions.numbers import DECIMAL_PATTERN, parse_number
from costward.operators.file_copies import find_duplicate_files
from costward.operators.joins import Lookup
from costward.operators.uploads import (
    get_accepted_files,
    find_malformed_lines,
    parse_provider_records,
    split_data_lines,
)
from costward.operators.validation import is_accepted
from costward.schema import NPI, PAYMENT
from costward.sources.landing import open_landing
from costward.sources.tables import overwrite_table
from costward.workspace import materialize, materialize_as_table, scratch_folder

PREVIEW_LINES = 5
# From narrowest to widest: a column gets the widest type that any of its values needs.
_INFERRED_TYPES = ["bigint", "double", "string"]


def raw_file_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, columns and a preview of each accepted file."""
    landing = open_landing(spark, data_dir)
    has_text = F.col("line_text") != ""
    line_stats = landing.lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"),
        F.count_if(has_text).alias("text_lines"),
    )
    # Spark applies the limit within each partition first, so a large file is not fully shuffled.
    first_lines = (
        landing.lines.filter(has_text)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("file_id").orderBy("line_no")),
        )
        .filter(F.col("place") <= 1 + PREVIEW_LINES)
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
                "opening"
            )
        )
    )
    # The first non-empty line is the header, unless the file starts with an empty line.
    first_line = F.col("opening")[0]
    header = F.when(
        first_line["line_no"] == F.col("first_line_no"), first_line["line_text"]
    )
    header_count = header.isNotNull().cast("int")
    preview = F.slice("opening.line_text", header_count + 1, PREVIEW_LINES)
    return (
        landing.uploads.filter(is_accepted())
        .join(line_stats.join(first_lines, "file_id"), "file_id", "left")
        .withColumn("column_names", csv_fields(header))
        .select(
            "file_id",
            "object_key",
            F.coalesce(F.col("text_lines") - header_count, F.lit(0)).alias("row_count"),
            F.size("column_names").alias("column_count"),
            "column_names",
            F.coalesce(preview, F.array()).alias("preview"),
        )
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each accepted file from all its values.

    Only lines whose field count matches the header are used, and empty fields count as missing.
    A single token such as "N/A" makes a column a string. A column without values has a null type.
    """
    landing = open_landing(spark, data_dir)
    files = materialize(get_accepted_files(landing.uploads, landing.lines))
    columns = files.select(
        "file_id", F.posexplode("layout").alias("index", "column_name")
    )
    observed_types = (
        split_data_lines(files, landing.lines, lambda fields: {"fields": fields})
        .filter(F.col("surplus_fields") == 0)
        .select("file_id", F.posexplode("fields").alias("index", "value"))
        .filter(F.col("value") != "")
        .groupBy("file_id", "index")
        .agg(
            F.max(_narrowest_type_index(F.col("value"))).alias("widest"),
            F.count("*").alias("values"),
        )
    )
    return columns.join(observed_types, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.get(F.lit(_INFERRED_TYPES), "widest").alias("data_type"),
        F.coalesce("values", F.lit(0)).alias("value_count"),
    )


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header layout in accepted files, when it was seen and its missing core columns."""
    landing = open_landing(spark, data_dir)
    return (
        get_accepted_files(landing.uploads, landing.lines)
        .groupBy(
            format_csv_line(F.col("layout")).alias("layout"),
            "missing_columns",
            "loadable",
        )
        .agg(
            F.count("*").alias("file_count"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
        .select(
            "layout",
            "file_count",
            "first_seen",
            "last_seen",
            "missing_columns",
            "loadable",
        )
    )


def run_line_quarantine(
    spark: SparkSession, landing_dir: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the quarantine table with the landing area's malformed lines and return it."""
    landing = open_landing(spark, landing_dir)
    files = get_accepted_files(landing.uploads, landing.lines)
    return overwrite_table(
        find_malformed_lines(files, landing.lines), quarantine_path
    ).read()


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a load would skip or only partially parse, each with the reason."""
    return run_line_quarantine(spark, data_dir, scratch_folder(spark, "quarantine"))


def duplicate_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted uploads that duplicate earlier content and would double-count providers."""
    landing = open_landing(spark, data_dir)
    duplicates = find_duplicate_files(
        landing.uploads.filter(is_accepted()), landing.lines
    )
    return duplicates.select("file_id", "object_key", "original_file_id", "line_count")


def redelivered_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, count records and sum payments for providers seen in an earlier upload.

    This detects files that partially overlap or repeat the same providers in a different layout.
    """
    landing = open_landing(spark, data_dir)
    files = get_accepted_files(landing.uploads, landing.lines)
    parsed = parse_provider_records(files, landing.lines, keep=["uploaded_at"])
    records = materialize_as_table(
        parsed.select("file_id", "uploaded_at", NPI, PAYMENT)
    )
    first_file_id = F.min(F.struct("uploaded_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    first_deliveries = records.dropna(subset=NPI).groupBy(NPI).agg(first_file_id)
    is_redelivered = F.col("file_id") != F.col("first_file_id")
    redelivered_payment = MoneySum.of(
        F.when(is_redelivered, F.col(PAYMENT))
    ).rounded_total()
    return (
        Lookup(first_deliveries, [NPI])
        .attach_to(records, "left")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_redelivered).alias("redelivered_count"),
            redelivered_payment.alias("redelivered_payment"),
        )
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in ``_INFERRED_TYPES`` of the narrowest type that can hold ``value``."""
    is_integer = parse_number(value, "bigint").isNotNull()
    return F.when(~value.rlike(DECIMAL_PATTERN), 2).when(is_integer, 0).otherwise(1)
