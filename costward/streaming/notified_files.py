"""Load the files referenced by notifications from storage and record each file's load status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costward.operators.cleaning import clean_for_load
from costward.operators.joins import Lookup
from costward.operators.summaries import outlier_count
from costward.operators.uploads import (
    get_header_lines,
    parse_provider_records,
    parse_headers,
)
from costward.operators.validation import extract_first_records, is_accepted
from costward.schema import FAILED, SUCCEEDED
from costward.sources.folders import Folder
from costward.sources.landing import read_landing_files, with_file_ids
from costward.sources.publishing import nothing
from costward.sources.tables import JOB_ERRORS, ParquetTable, processed_table
from costward.streaming.batches import start_foreach_batch
from costward.streaming.increments import IncrementalTable
from costward.workspace import materialize, releasing_intermediates, create_local_df

_FILE_KEY = ["bucket_name", "object_key"]
_FILE_STATUS_TYPES = {
    **dict.fromkeys([*_FILE_KEY, "status", "failure"], "string"),
    **dict.fromkeys(["rows_written", "outliers"], "bigint"),
    "error": "string",
    "attempt": "int",
}
# These failures can resolve without a new upload, so they are retried automatically.
_TRANSIENT_FAILURES = ["not_found", "read_error"]


def notified_row_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the processed table of :func:`start_notified_file_stream`, with source file keys."""
    return processed_table(spark, output, dict.fromkeys(_FILE_KEY, "string"))


def file_status_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table holding the latest load status of each notified file.

    ``failure`` is ``not_found``, ``read_error``, ``bad_header``, ``write_error`` or null.
    """

    def get_latest_statuses(status_df: DataFrame) -> DataFrame:
        details = F.struct(
            *(name for name in _FILE_STATUS_TYPES if name not in _FILE_KEY)
        )
        latest_df = status_df.groupBy(*_FILE_KEY).agg(
            F.max_by(details, "attempt").alias("notice")
        )
        return latest_df.select(*_FILE_KEY, "notice.*")

    return IncrementalTable(
        spark, f"{output}/_notices/latest", _FILE_STATUS_TYPES, get_latest_statuses
    )


def start_notified_file_stream(
    events_df: DataFrame,
    landing_dir: str,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    path: Column | None = None,
) -> StreamingQuery:
    """Clean, flag and append each file with a valid notification, exactly once.

    Files are read from ``<bucket>/<key>`` under ``landing_dir``, unless ``path`` derives another
    location from ``bucket_name`` and ``object_key``. The folder is never listed, and only notified
    files are opened. A failed file writes no rows and does not stop the stream. Missing or
    unreadable files are retried at every startup and batch; other failures are retried on the
    file's next notification.
    """
    spark = events_df.sparkSession
    folder = Folder.at(events_df.sparkSession, landing_dir)
    target_table = notified_row_table(spark, output)
    status_table = file_status_table(spark, output)
    if path is None:
        # A bucket name containing a slash could alias a file in another bucket.
        path = F.when(F.col("bucket_name").contains("/"), "").otherwise(
            F.concat_ws("/", *_FILE_KEY)
        )

    def record_statuses(change_id: str) -> None:
        status_path = f"{target_table.publisher.receipt(change_id)}/notices"
        status_table.add(
            ParquetTable(spark, status_path, _FILE_STATUS_TYPES).read(), change_id
        )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        if target_table.publisher.has_applied(change_id):
            return
        pending_df = materialize(
            _get_pending_files(batch_df, status_table.read()).withColumn("path", path)
        )
        if not pending_df.isEmpty():
            # Stage the statuses with the rows so that a single rename commits both.
            target_table.publisher.publish(
                _stage_batch(pending_df, folder, target_table), nothing, change_id
            )
            record_statuses(change_id)

    applied_ids = target_table.publisher.applied_changes()
    with releasing_intermediates():
        for change_id in set(applied_ids) - set(status_table.applied_changes()):
            record_statuses(change_id)
        if applied_ids:
            empty_df = create_local_df(
                spark, [], "bucket_name string, object_key string"
            )
            process_batch(empty_df, f"start-{len(applied_ids)}")
    valid_df = extract_first_records(events_df).filter(is_accepted()).select(*_FILE_KEY)
    return start_foreach_batch(valid_df, checkpoint_dir, process_batch, interval)


def _get_pending_files(notifications_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return the files to load or retry, with their ``attempt`` number and ``earlier_failure``."""
    file_lookup = Lookup(notifications_df.distinct(), _FILE_KEY)
    with_status_df = file_lookup.facts.join(
        file_lookup.attach_to(status_df, "left_semi"), _FILE_KEY, "left"
    )
    retry_df = status_df.filter(F.col("failure").isin(_TRANSIENT_FAILURES))
    pending_df = with_status_df.filter(
        ~F.col("status").eqNullSafe(SUCCEEDED)
    ).unionByName(retry_df)
    attempt = (F.zeroifnull("attempt") + 1).alias("attempt")
    return pending_df.select(
        *_FILE_KEY, attempt, F.col("failure").alias("earlier_failure")
    ).distinct()


def _stage_batch(pending_df: DataFrame, folder: Folder, table: ParquetTable) -> str:
    """Stage the rows of valid files and any changed statuses, and return the staging path."""
    existing_df = folder.find_files(pending_df).withColumn("exists", F.lit(True))
    uploads_df = with_file_ids(pending_df.join(existing_df, "path", "left"))
    landing = read_landing_files(folder, uploads_df)
    failure = (
        F.when(F.col("exists").isNull(), "not_found")
        .when(F.col("error").isNotNull(), "read_error")
        .when(~F.col("loadable"), "bad_header")
    )
    with_headers_df = parse_headers(
        uploads_df.drop("error").join(
            get_header_lines(landing.lines), "file_id", "left"
        )
    )
    with_errors_df = with_headers_df.join(landing.errors, "file_id", "left")
    files_df = materialize(with_errors_df.withColumn("failure", failure))
    try:
        staging_table = _stage_records(files_df, landing.lines, table)
    except JOB_ERRORS as error:
        table.check_writable()
        files_df = _flag_unwritable_files(files_df, landing.lines, table, error)
        staging_table = _stage_records(files_df, landing.lines, table)

    rows_by_file = staging_table.read().groupBy(*_FILE_KEY)
    counts_df = rows_by_file.agg(
        F.count("*").alias("rows_written"), outlier_count("outliers")
    )
    status_changed = (
        ~F.col("failure").eqNullSafe(F.col("earlier_failure"))
        | F.col("failure").isNull()
    )
    status = F.when(F.col("failure").isNull(), SUCCEEDED).otherwise(FAILED)
    status_df = (
        files_df.filter(status_changed)
        .join(counts_df, _FILE_KEY, "left")
        .withColumn("status", status)
    )
    filled_df = status_df.fillna({"rows_written": 0, "outliers": 0})
    filled_df.select(*_FILE_STATUS_TYPES).write.parquet(f"{staging_table.path}/notices")
    return staging_table.path


def _stage_records(
    files_df: DataFrame, lines_df: DataFrame, table: ParquetTable
) -> ParquetTable:
    records_df = parse_provider_records(
        files_df.filter(F.col("failure").isNull()), lines_df, keep=_FILE_KEY
    )
    return table.stage(clean_for_load(records_df, keep=_FILE_KEY))


def _flag_unwritable_files(
    files_df: DataFrame, lines_df: DataFrame, table: ParquetTable, error: Exception
) -> DataFrame:
    """Bisect ``files_df`` to find the files that caused ``error`` and mark them ``write_error``."""
    is_candidate = F.col("failure").isNull()
    min_id, max_id = (
        files_df.filter(is_candidate).agg(F.min("file_id"), F.max("file_id")).first()
    )
    if min_id == max_id:
        updates = {"failure": "write_error", "error": str(error)}
        return files_df.withColumns(
            {
                name: F.when(is_candidate, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    is_lower_half = F.col("file_id") <= (min_id + max_id) // 2
    halves = []
    for half_df in (files_df.filter(is_lower_half), files_df.filter(~is_lower_half)):
        try:
            _stage_records(half_df, lines_df, table)
            halves.append(half_df)
        except JOB_ERRORS as staging_error:
            halves.append(
                _flag_unwritable_files(half_df, lines_df, table, staging_error)
            )
    return materialize(halves[0].unionByName(halves[1]))
