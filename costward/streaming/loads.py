"""Exactly-once streaming ingestion of uploads from notifications or a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costward.operators.cleaning import clean_for_load
from costward.operators.joins import Lookup
from costward.operators.summaries import outlier_count
from costward.operators.uploads import (
    get_accepted_files,
    build_file_lookup,
    get_header_lines,
    parse_provider_records,
    parse_headers,
)
from costward.operators.validation import (
    FILE_KEY_COLUMNS,
    extract_first_records,
    is_accepted,
)
from costward.schema import FAILED, SUCCEEDED
from costward.sources.dataset import ARRIVAL_EVENTS, stream_table
from costward.sources.landing import (
    copy_hidden_files,
    read_landing_tables,
    stream_csv_lines,
)
from costward.sources.tables import ParquetTable, processed_table
from costward.streaming.batches import start_foreach_batch
from costward.workspace import materialize, releasing_intermediates, scratch_folder


def announced_row_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the processed table of :func:`start_announced_upload_stream`, with source file IDs."""
    return processed_table(spark, output, {"file_id": "bigint"})


def announced_upload_log(spark: SparkSession, output: str) -> ParquetTable:
    """Return the log of uploads and headers processed by :func:`start_announced_upload_stream`."""
    types = {
        "file_id": "bigint",
        "object_key": "string",
        "header_line_no": "bigint",
        "layout": "array<string>",
        "loadable": "boolean",
        "change_id": "string",
    }
    return ParquetTable(spark, f"{output}/_uploads/log", types)


def ingested_file_log(spark: SparkSession, output: str) -> ParquetTable:
    """Return the file log of :func:`start_landing_folder_stream`, including rejection reasons."""
    types = {"uri": "string", "status": "string", "missing_columns": "array<string>"}
    return ParquetTable(spark, f"{output}/_files/log", types)


def start_announced_upload_stream(
    events_df: DataFrame,
    data_dir: str,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each dataset upload with a valid notification to the processed table at ``output``.

    Each upload is loaded once, regardless of duplicate notifications. Notifications are persisted,
    so an upload that is listed later is loaded by the next batch or restart. An upload missing a
    core column writes no rows and does not fail the stream.
    """
    spark = events_df.sparkSession
    upload_log = announced_upload_log(spark, output)
    target_table = announced_row_table(spark, output)
    valid_df = (
        extract_first_records(events_df).filter(is_accepted()).select(*FILE_KEY_COLUMNS)
    )
    notification_log = ParquetTable(
        spark, f"{output}/_announcements/log", dict(valid_df.dtypes)
    )

    def load_pending_uploads(change_id: str) -> None:
        landing = read_landing_tables(spark, data_dir)
        # Log this change's uploads first, so that a replay loads exactly the same files.
        if not upload_log.publisher.has_applied(change_id):
            pending_df = landing.uploads.filter(is_accepted()).join(
                upload_log.read(), "file_id", "left_anti"
            )
            matched_df = (
                Lookup(pending_df, FILE_KEY_COLUMNS)
                .attach_to(notification_log.read())
                .distinct()
            )
            if (file_lookup := build_file_lookup(matched_df)).is_empty:
                return
            files_df = get_accepted_files(
                file_lookup.facts, file_lookup.attach_to(landing.lines, "left_semi")
            )
            upload_log.append_once(
                files_df.withColumn("change_id", F.lit(change_id)), change_id
            )
        batch_files_df = upload_log.read().filter(F.col("change_id") == change_id)
        cleaned_df = clean_for_load(
            parse_provider_records(batch_files_df, landing.lines), keep=["file_id"]
        )
        target_table.append_once(cleaned_df, change_id)

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        notification_log.append_once(batch_df.distinct(), change_id)
        load_pending_uploads(change_id)

    if notification_log.publisher.applied_changes():
        with releasing_intermediates():
            load_pending_uploads(
                f"start-{len(target_table.publisher.applied_changes())}"
            )
    return start_foreach_batch(valid_df, checkpoint_dir, process_batch, interval)


def announced_load_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the load status, row count and outlier count of each upload processed so far."""
    rows_by_file = announced_row_table(spark, output).read().groupBy("file_id")
    counts_df = rows_by_file.agg(
        F.count("*").alias("rows_written"), outlier_count("outliers")
    )
    uploads_df = (
        announced_upload_log(spark, output)
        .read()
        .select("file_id", "object_key", _load_status())
    )
    return uploads_df.join(counts_df, "file_id", "left").fillna(
        {"rows_written": 0, "outliers": 0}
    )


def start_landing_folder_stream(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean, flag and append each new CSV file under ``landing_dir``, parsed by its own header.

    Files must appear atomically, by upload or rename. They are tracked by path, so an overwritten
    file is not read again; reload such corrections in a batch job. Spark ignores file names that
    start with a dot or an underscore. Tasks scan for those at startup and after each batch, so a
    running stream may not pick them up until another file arrives.
    """
    file_log = ingested_file_log(spark, output)
    target_table = processed_table(spark, output)
    copies_dir = f"{checkpoint_dir}/copies"

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        # A batch is split into the same blocks on every read, so the order is deterministic.
        lines_df = batch_df.withColumns(
            {"file_id": F.col("uri"), "line_no": _line_sort_key()}
        )
        files_df = materialize(
            parse_headers(get_header_lines(lines_df.filter("block_start = 0")))
        )
        target_table.append_once(
            clean_for_load(parse_provider_records(files_df, lines_df)), change_id
        )
        file_log.append_once(
            files_df.select("*", F.col("file_id").alias("uri"), _load_status()),
            change_id,
        )
        if interval:
            copy_hidden_files(spark, landing_dir, copies_dir)

    copy_hidden_files(spark, landing_dir, copies_dir)
    stream_df = stream_csv_lines(spark, [landing_dir, copies_dir], files_per_batch)
    return start_foreach_batch(stream_df, checkpoint_dir, process_batch, interval)


def event_triggered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload with a valid notification in the stream and return the load report."""
    events_df = stream_table(spark, data_dir, ARRIVAL_EVENTS)
    scratch_dir = scratch_folder(spark, "loads")
    output = f"{scratch_dir}/processed"
    start_announced_upload_stream(
        events_df, data_dir, output, f"{scratch_dir}/progress"
    ).awaitTermination()
    return announced_load_report(spark, output)


def _line_sort_key() -> Column:
    """Return a sort key that is lowest for a file's first line; later blocks sort last."""
    is_first_block = F.col("block_start") == 0
    return F.when(is_first_block, F.monotonically_increasing_id()).otherwise(2**63 - 1)


def _load_status() -> Column:
    return F.when(F.col("loadable"), SUCCEEDED).otherwise(FAILED).alias("status")
