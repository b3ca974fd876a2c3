"""Tables maintained from the stream of arrival notifications.

Notifications can arrive days late and must still be counted, so no watermarks are used. Hourly
counts are small enough for Spark's state store. State that grows with the number of files is kept
in the output tables instead of on the executors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costward.functions.verdicts import MALFORMED_EVENT
from costward.operators.bursts import burst_changes, aggregate_file_activity
from costward.operators.validation import (
    explode_records,
    extract_first_records,
    is_accepted,
    with_validation_result,
)
from costward.sources.dataset import ARRIVAL_EVENTS, stream_table
from costward.streaming.batches import start_foreach_batch
from costward.streaming.increments import IncrementalTable
from costward.workspace import materialize, scratch_folder

LATE_AFTER_SECONDS = 3600
_FILE_VERSION_KEY = ["bucket_name", "object_key", "etag"]
_DELIVERY_KEY = ["bucket_name", "folder"]
_BURST_TYPES = {
    **dict.fromkeys(_DELIVERY_KEY, "string"),
    **dict.fromkeys(["first_sent_at", "last_sent_at"], "timestamp"),
    **dict.fromkeys(["record_count", "file_count"], "bigint"),
}


def hourly_verdict_table(spark: SparkSession, path: str) -> IncrementalTable:
    key_types = {"hour_start": "timestamp", "reason": "string"}
    metric_types = dict.fromkeys(["event_count", "late_count", "total_bytes"], "bigint")

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Each update carries an hour's cumulative counts, which only grow, so the max is the latest.
        latest_counts = F.max(F.struct(*metric_types)).alias("figures")
        return df.groupBy(*key_types).agg(latest_counts).select(*key_types, "figures.*")

    return IncrementalTable(
        spark, path, {**key_types, **metric_types}, get_latest_counts
    )


def load_request_table(spark: SparkSession, path: str) -> IncrementalTable:
    def aggregate_requests(df: DataFrame) -> DataFrame:
        return df.groupBy(*_FILE_VERSION_KEY).agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.sum("mentions").alias("mentions"),
        )

    metric_types = {"first_sent_at": "timestamp", "mentions": "bigint"}
    types = {**dict.fromkeys(_FILE_VERSION_KEY, "string"), **metric_types}
    return IncrementalTable(spark, path, types, aggregate_requests)


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current bursts written to ``path`` by :func:`start_delivery_burst_stream`."""
    return _burst_table(spark, path).read().select(*_BURST_TYPES)


def start_hourly_validation_stream(
    events_df: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain event counts by hour sent and validation result in :func:`hourly_verdict_table`."""
    table = hourly_verdict_table(events_df.sparkSession, output)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    size_bytes = F.when(F.col("reason") != MALFORMED_EVENT, F.col("size_bytes"))
    counts_df = (
        with_validation_result(extract_first_records(events_df))
        .groupBy(F.window("sent_at", "1 hour")["start"].alias("hour_start"), "reason")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(delay_micros > LATE_AFTER_SECONDS * 1_000_000).alias(
                "late_count"
            ),
            F.sum(size_bytes).alias("total_bytes"),
        )
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        # Materialize even on a no-op replay: Spark only commits state once the batch is computed.
        table.add(materialize(batch_df), change_id)

    return start_foreach_batch(
        counts_df, checkpoint_dir, process_batch, interval, output_mode="update"
    )


def start_load_request_stream(
    events_df: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid notifications by file version into :func:`load_request_table`."""
    table = load_request_table(events_df.sparkSession, output)
    requests_df = _valid_records(events_df).select(
        *_FILE_VERSION_KEY,
        F.col("sent_at").alias("first_sent_at"),
        F.lit(1).alias("mentions"),
    )
    return start_foreach_batch(requests_df, checkpoint_dir, table.add, interval)


def start_delivery_burst_stream(
    events_df: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Sessionize valid arrivals into bursts per delivery folder; see :func:`read_bursts`.

    A late event can merge two bursts, and distinct file counts are not additive. Each batch
    therefore logs its file activity, and the adjacent bursts are recomputed from that log.
    """
    spark = events_df.sparkSession
    table = _burst_table(spark, output)
    records_df = _valid_records(events_df).select(
        "bucket_name", _object_key_prefix(), "object_key", "sent_at"
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        if table.has_applied(change_id):
            return
        activity_df = materialize(aggregate_file_activity(batch_df, _DELIVERY_KEY))
        log_path = f"{output}/_sightings/log"
        activity_log = IncrementalTable(
            spark, log_path, dict(activity_df.dtypes), lambda df: df, sort_by="slot"
        )
        activity_log.add(activity_df, change_id)
        table.add(
            burst_changes(
                activity_df, activity_log.read(), table.read(), _DELIVERY_KEY
            ),
            change_id,
        )

    return start_foreach_batch(records_df, checkpoint_dir, process_batch, interval)


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all notifications and return hourly counts of accepted, rejected and late arrivals.

    Events are grouped by the UTC hour they were sent. An event delayed by over an hour is late.
    """
    events_df = stream_table(spark, data_dir, ARRIVAL_EVENTS)
    scratch_dir = scratch_folder(spark, "hourly")
    start_hourly_validation_stream(
        events_df, f"{scratch_dir}/table", f"{scratch_dir}/progress"
    ).awaitTermination()
    return hourly_verdict_table(spark, f"{scratch_dir}/table").read()


def stream_notification_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one load request per file version, so duplicate notifications do not trigger reloads.

    A version is a bucket, key and ETag. All valid records are included, not just an event's first.
    """
    events_df = stream_table(spark, data_dir, ARRIVAL_EVENTS)
    scratch_dir = scratch_folder(spark, "dedup")
    start_load_request_stream(
        events_df, f"{scratch_dir}/table", f"{scratch_dir}/progress"
    ).awaitTermination()
    return load_request_table(spark, f"{scratch_dir}/table").read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of valid arrivals per delivery folder, so each burst needs only one load.

    A burst ends after an inactivity gap of more than 30 minutes.
    """
    events_df = stream_table(spark, data_dir, ARRIVAL_EVENTS)
    scratch_dir = scratch_folder(spark, "bursts")
    start_delivery_burst_stream(
        events_df, f"{scratch_dir}/table", f"{scratch_dir}/progress"
    ).awaitTermination()
    return read_bursts(spark, f"{scratch_dir}/table")


def _burst_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the burst changelog table, in which retractions cancel matching inserts."""
    types = {**_BURST_TYPES, "last_slot": "bigint"}

    def apply_retractions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*types)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )

    return IncrementalTable(
        spark, path, {**types, "change": "bigint"}, apply_retractions, "last_slot"
    )


def _valid_records(events_df: DataFrame) -> DataFrame:
    return explode_records(events_df).filter(is_accepted())


def _object_key_prefix() -> Column:
    """Return the object key before its last slash, or an empty string if it has none."""
    file_name = F.substring_index("object_key", "/", -1)
    return F.left("object_key", F.length("object_key") - F.length(file_name) - 1).alias(
        "folder"
    )
