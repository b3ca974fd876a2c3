"""Provider ETL: load a raw catalog table into the processed table, partitioned by state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.operators.cleaning import clean_for_load
from costward.operators.joins import join_on
from costward.operators.summaries import outlier_count, total_payment
from costward.schema import HIGH_COST_THRESHOLD, STATE
from costward.sources.catalog import (
    read_catalog_table,
    register_source,
    create_scratch_database,
)
from costward.sources.dataset import PROVIDER_RAW, PROVIDER_REVISIONS, table_path
from costward.sources.tables import ParquetTable, processed_table
from costward.workspace import materialize

log = logging.getLogger(__name__)

PROCESSED_TABLE = "processed"


def run_provider_load(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    output: str,
    threshold: float = HIGH_COST_THRESHOLD,
) -> ParquetTable:
    """Clean ``database.table``, flag outliers and append all rows to the table at ``output``.

    A source missing a core column fails before anything is written. The load is not idempotent:
    existing rows are kept, so loading the same source twice creates duplicates.
    """
    cleaned = clean_for_load(
        read_catalog_table(spark, database, table), threshold=threshold
    )
    processed = processed_table(spark, output)
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(job_name)
    try:
        processed.append(cleaned)
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s appended %s.%s to %s", job_name, database, table, output)
    return processed


def load_delivery(
    spark: SparkSession, data_dir: str, source_table: str, database: str, location: str
) -> DataFrame:
    """Load one dataset table into ``database.processed`` and read it back through the catalog."""
    register_source(spark, database, source_table, table_path(data_dir, source_table))
    output = f"{location}/{PROCESSED_TABLE}"
    processed = run_provider_load(
        spark, f"load {source_table}", database, source_table, output
    )
    return processed.register(database, PROCESSED_TABLE)


def provider_etl_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw provider table into a new processed table and return the stored rows."""
    return load_delivery(
        spark, data_dir, PROVIDER_RAW, *create_scratch_database(spark, "load")
    )


def provider_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the revisions as a second batch and summarize the catalog table by state."""
    database, location = create_scratch_database(spark, "append")
    initial = load_delivery(spark, data_dir, PROVIDER_RAW, database, location)
    stats_before = materialize(
        initial.groupBy(STATE).agg(F.count("*").alias("rows_before"))
    )
    updated = load_delivery(spark, data_dir, PROVIDER_REVISIONS, database, location)
    stats_after = updated.groupBy(STATE).agg(
        F.count("*").alias("rows_after"), outlier_count("outliers"), total_payment()
    )
    return (
        join_on(stats_after, stats_before, [STATE], "left")
        .fillna({"rows_before": 0})
        .select(STATE, "rows_before", "rows_after", "outliers", "total_payment")
    )
