"""Metadata checks on incoming files. These use names and sizes and never read file contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.verdicts import response_body
from costward.operators.joins import Lookup
from costward.operators.quantiles import quantile_columns
from costward.operators.validation import (
    FILE_KEY_COLUMNS,
    explode_records,
    extract_first_records,
    is_accepted,
    with_validation_message,
    with_validation_result,
)
from costward.sources.dataset import ARRIVAL_EVENTS, LANDING_FILES, read_table
from costward.sources.landing import list_uploads
from costward.sources.tables import ParquetTable
from costward.workspace import scratch_folder

_VALIDATION_COLUMNS = (*FILE_KEY_COLUMNS, "status_code", "reason")
_MICROS_PER_DAY = 24 * 3600 * 1_000_000


def run_file_validation(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Validate every upload and write the results for downstream steps.

    The results are partitioned into ``list=accepted`` and ``list=rejected`` under ``output``.
    """
    validated = with_validation_message(
        with_validation_result(list_uploads(spark, landing))
    )
    partition_col = (
        F.when(is_accepted(), "accepted").otherwise("rejected").alias("list")
    )
    results = validated.select(
        "file_id", *_VALIDATION_COLUMNS, "message", partition_col
    )
    table = ParquetTable(spark, output, dict(results.dtypes), ["list"], rebalance=False)
    table.replace(results)
    return table.read().drop("list")


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each upload in the landing listing."""
    return run_file_validation(spark, data_dir, scratch_folder(spark, "verdicts"))


def validate_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation response for each notification, based only on its first record.

    A payload is reported as malformed unless it is valid JSON with a bucket, key and size.
    """
    records = extract_first_records(read_table(spark, data_dir, ARRIVAL_EVENTS))
    body = response_body(F.col("message")).alias("body")
    return with_validation_message(with_validation_result(records)).select(
        "event_id", *_VALIDATION_COLUMNS, "message", body
    )


def validate_all_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record, so that no file in a multi-record notification is skipped."""
    records = explode_records(read_table(spark, data_dir, ARRIVAL_EVENTS))
    return with_validation_result(records).select(
        "event_id", "record_index", *_VALIDATION_COLUMNS
    )


def reconcile_notifications(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Count each upload's notification records, in total and in the first (validated) position."""
    notification_counts = (
        explode_records(events)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.col("record_index") == 0).alias("first_mentions"),
        )
    )
    status = (
        F.when(F.col("mentions") == 0, "unannounced")
        .when(F.col("first_mentions") == 0, "overlooked")
        .when(F.col("first_mentions") == 1, "once")
        .otherwise("repeated")
    )
    return (
        Lookup(notification_counts, FILE_KEY_COLUMNS)
        .attach_to(uploads, "left")
        .fillna({"mentions": 0, "first_mentions": 0})
        .select(
            "file_id",
            "object_key",
            "mentions",
            "first_mentions",
            status.alias("status"),
        )
    )


def notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the uploads that were never validated, or were validated more than once.

    Records are joined to uploads on bucket, key and size. An upload is ``overlooked`` if it
    appears in a notification, but never as the first record.
    """
    return reconcile_notifications(
        read_table(spark, data_dir, LANDING_FILES),
        read_table(spark, data_dir, ARRIVAL_EVENTS),
    )


def notification_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notification latency quantiles per UTC day, which show how long a load must wait."""
    sent_micros = F.unix_micros("sent_at")
    day = F.date_from_unix_date(
        F.floor(sent_micros / _MICROS_PER_DAY).cast("int")
    ).alias("sent_on")
    delay = ((F.unix_micros("received_at") - sent_micros) / 1e6).alias("delay")
    delays = read_table(spark, data_dir, ARRIVAL_EVENTS).select(day, delay)
    quantiles = {
        "median_seconds": 0.5,
        "p95_seconds": 0.95,
        "p99_seconds": 0.99,
        "max_seconds": 1.0,
    }
    summary = quantile_columns(delays, "delay", quantiles, by=["sent_on"])
    return summary.withColumnRenamed("value_count", "event_count")
