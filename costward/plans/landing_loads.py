"""Batch loads that ingest uploads from a landing area."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.operators.cleaning import clean_for_load
from costward.operators.summaries import (
    top_specialties,
    top_states,
    total_payment,
    with_position,
)
from costward.operators.uploads import get_accepted_files, parse_provider_records
from costward.plans.provider_load import PROCESSED_TABLE
from costward.schema import SPECIALTY, STATE
from costward.sources.catalog import create_database, create_scratch_database
from costward.sources.landing import open_landing
from costward.sources.tables import processed_table, overwrite_table
from costward.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

RAW_TABLE = "raw"
REJECTED_FILES_TABLE = "refused_files"


def run_raw_load(
    spark: SparkSession, landing_dir: str, database: str, output: str
) -> DataFrame:
    """Rebuild the table ``database.raw`` from the core columns of all accepted uploads.

    Files missing a core column are rejected and listed, with their missing columns, in
    ``database.refused_files``. Both tables are stored under ``output``.
    """
    landing = open_landing(spark, landing_dir)
    files = materialize(get_accepted_files(landing.uploads, landing.lines))
    create_database(spark, database, output)

    rejected = files.filter(~F.col("loadable"))
    rejected = rejected.select(
        "file_id", "bucket_name", "object_key", "missing_columns"
    )
    report = overwrite_table(rejected, f"{output}/{REJECTED_FILES_TABLE}").register(
        database, REJECTED_FILES_TABLE
    )
    if count := report.count():
        log.warning(
            "%d files lack core columns; see %s.%s",
            count,
            database,
            REJECTED_FILES_TABLE,
        )

    records = parse_provider_records(files, landing.lines)
    return overwrite_table(records, f"{output}/{RAW_TABLE}").register(
        database, RAW_TABLE
    )


def run_cost_reports(
    spark: SparkSession, landing_dir: str, database: str, output: str
) -> DataFrame:
    """Rebuild the raw and processed tables from the uploads, and rank specialties and states.

    Both tables are overwritten, so a rerun does not double-count uploads.
    """
    raw = run_raw_load(spark, landing_dir, database, output)
    processed = processed_table(spark, f"{output}/{PROCESSED_TABLE}")
    processed.replace(clean_for_load(raw))
    return build_cost_reports(processed.register(database, PROCESSED_TABLE))


def build_cost_reports(processed: DataFrame) -> DataFrame:
    """Union the top ten specialties by average payment and the top ten states by total payment."""

    def build_report(
        name: str, top_groups: DataFrame, measure: str, key: str
    ) -> DataFrame:
        return with_position(top_groups, measure, key).select(
            F.lit(name).alias("report"),
            "position",
            F.col(key).alias("group_value"),
            "provider_count",
            "avg_payment",
            "total_payment",
        )

    states = top_states(processed).withColumnRenamed("total_provider", "provider_count")
    by_specialty = build_report(
        "specialties", top_specialties(processed), "avg_payment", SPECIALTY
    )
    return by_specialty.unionByName(
        build_report("states", states, "total_payment", STATE)
    )


def run_reload(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Overwrite the processed table at ``output`` with the latest loadable upload of each file.

    A later upload that cannot be loaded is ignored. Stored rows keep their ``file_id``.
    Returns the selected upload, loaded row count and total payment per bucket and object key.
    """
    landing = open_landing(spark, landing_dir)
    latest = F.max(
        F.struct("uploaded_at", "file_id", "header_line_no", "layout", "loadable")
    )
    latest_files = materialize(
        get_accepted_files(landing.uploads, landing.lines)
        .filter("loadable")
        .groupBy("bucket_name", "object_key")
        .agg(latest.alias("latest"), (F.count("*") - 1).alias("superseded"))
        .select("bucket_name", "object_key", "superseded", "latest.*")
    )
    processed = processed_table(spark, output, {"file_id": "bigint"})
    processed.replace(
        clean_for_load(
            parse_provider_records(latest_files, landing.lines), keep=["file_id"]
        )
    )

    by_file = processed.read().groupBy("file_id")
    load_stats = by_file.agg(F.count("*").alias("rows_loaded"), total_payment())
    return (
        latest_files.join(load_stats, "file_id", "left")
        .fillna({"rows_loaded": 0})
        .select(
            "bucket_name",
            "object_key",
            "file_id",
            "superseded",
            "rows_loaded",
            "total_payment",
        )
    )


def landing_to_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed, uncleaned records of all accepted uploads, regardless of column layout."""
    return run_raw_load(spark, data_dir, *create_scratch_database(spark, "raw"))


def landing_to_cost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both top-ten cost reports end to end from the uploads."""
    return run_cost_reports(spark, data_dir, *create_scratch_database(spark, "reports"))


def reload_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing area so that a re-uploaded file supersedes its earlier versions."""
    return run_reload(spark, data_dir, scratch_folder(spark, "reload"))
