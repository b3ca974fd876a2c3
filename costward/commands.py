"""Job entry points for schedulers, configured with scalar arguments such as names and paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costward.plans import corrections
from costward.plans.arrivals import run_file_validation
from costward.plans.checked_load import run_checked_load
from costward.plans.costs import run_cost_cube
from costward.plans.exploration import profile_csv, run_clean_export
from costward.plans.landing_checks import run_line_quarantine
from costward.plans.landing_loads import (
    build_cost_reports,
    run_cost_reports,
    run_reload,
)
from costward.plans.processed_reports import get_high_cost_providers
from costward.plans.provider_load import run_provider_load
from costward.plans.provider_periods import run_history_update
from costward.plans.quality import run_quality_check
from costward.plans.warehouse import publish_warehouse
from costward.queries import find_queries
from costward.schema import FAILED, HIGH_COST_THRESHOLD
from costward.sources.catalog import create_database, register_source
from costward.sources.csv_files import write_csv
from costward.sources.dataset import (
    ARRIVAL_EVENTS,
    PROVIDER_RAW,
    PROVIDER_REVISIONS,
    read_providers,
    read_table,
    stream_table,
)
from costward.sources.tables import overwrite_table, open_processed_table
from costward.streaming import loads, notifications, providers
from costward.streaming.notified_files import start_notified_file_stream
from costward.workspace import scratch_folder


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a dataset, optionally writing the result as Parquet."""
    queries = find_queries()
    if name not in queries:
        raise SystemExit(f"There is no query named {name}; see the list command")
    result = queries[name](spark, data)
    return overwrite_table(result, output).read() if output else result


def load(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    output: str,
    threshold: float = HIGH_COST_THRESHOLD,
    source: str | None = None,
    source_format: str = "parquet",
) -> None:
    """Clean a raw catalog table and append it to the processed table.

    Without a persistent metastore, pass the raw Parquet or CSV path as --source to register it
    first.
    """
    if source:
        create_database(spark, database, scratch_folder(spark, "catalog"))
        register_source(spark, database, table, source, source_format)
    run_provider_load(spark, job_name, database, table, output, threshold)


def report(spark: SparkSession, processed: str) -> DataFrame:
    """Show the top ten specialties and states of a processed table."""
    return build_cost_reports(open_processed_table(spark, processed).read())


def extract(spark: SparkSession, processed: str, state: str, output: str) -> None:
    """Export one state's high-cost providers from a processed table to CSV."""
    write_csv(
        get_high_cost_providers(open_processed_table(spark, processed).read(), state),
        output,
    )


def profile(
    spark: SparkSession, source: str, multiline: bool = True
) -> dict[str, DataFrame]:
    """Profile a provider CSV: columns, first rows, nulls, statistics and costliest specialties."""
    return profile_csv(spark, source, multiline)


def clean_export(
    spark: SparkSession, source: str, export: str, multiline: bool = True
) -> None:
    """Fill a provider CSV's nulls with zero, flag the top one percent of payments and write CSV."""
    run_clean_export(spark, source, export, multiline)


def validate(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Validate a landing area's files and write the accepted and rejected lists."""
    return run_file_validation(spark, landing, output).groupBy("reason").count()


def checked_load(spark: SparkSession, landing: str, output: str) -> None:
    """Validate, load and verify each bucket of a landing area; exit with an error if one fails."""
    runs = run_checked_load(spark, landing, output)
    runs.show(truncate=False)
    if failure_count := runs.filter(F.col("status") == FAILED).count():
        raise SystemExit(f"{failure_count} of the runs failed")


def landing_reports(
    spark: SparkSession, landing: str, database: str, output: str
) -> DataFrame:
    """Rebuild the raw and processed tables from a landing area and show both cost reports."""
    return run_cost_reports(spark, landing, database, output)


def reload(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Rebuild a processed table from the latest valid upload of each file name."""
    return run_reload(spark, landing, output)


def quarantine_lines(spark: SparkSession, landing: str, quarantine: str) -> DataFrame:
    """Quarantine invalid lines from a landing area's accepted files."""
    return run_line_quarantine(spark, landing, quarantine).groupBy("reason").count()


def check_quality(spark: SparkSession, data: str, quarantine: str) -> DataFrame:
    """Count the raw provider rows that fail each data quality rule and quarantine them."""
    return run_quality_check(read_table(spark, data, PROVIDER_RAW), quarantine)


def load_revisable(spark: SparkSession, data: str, processed: str) -> None:
    """Append a dataset's raw rows to a processed table, keeping the year to support revisions."""
    table = corrections.revisable_table(spark, processed)
    corrections.load_revisable(table, read_table(spark, data, PROVIDER_RAW))


def merge_revisions(spark: SparkSession, data: str, processed: str) -> None:
    """Merge a dataset's revisions into a table made by load-revisable."""
    revisions = read_table(spark, data, PROVIDER_REVISIONS)
    corrections.merge_revisions(open_processed_table(spark, processed), revisions)


def repair(spark: SparkSession, processed: str) -> None:
    """Deduplicate a processed table after a load ran twice."""
    corrections.deduplicate_table(open_processed_table(spark, processed))


def compact(
    spark: SparkSession,
    processed: str,
    target_bytes: int = corrections.TARGET_FILE_BYTES,
) -> None:
    """Compact the small files that frequent loads leave in a processed table."""
    corrections.compact_state_partitions(
        open_processed_table(spark, processed), target_bytes
    )


def cube(spark: SparkSession, data: str, output: str) -> None:
    """Overwrite the dashboard table of costs by year, state and specialty."""
    run_cost_cube(read_providers(spark, data), output)


def publish(spark: SparkSession, processed: str, database: str, location: str) -> None:
    """Publish a table made by load-revisable as the warehouse's star schema."""
    publish_warehouse(open_processed_table(spark, processed).read(), database, location)


def history(spark: SparkSession, data: str, database: str, location: str) -> None:
    """Add a dataset's new years to the history of each provider's state and specialty."""
    run_history_update(read_table(spark, data, PROVIDER_RAW), database, location)


def load_notified(
    spark: SparkSession,
    notifications: str,
    landing: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the landing files referenced by a directory of Parquet notification events."""
    events = spark.readStream.schema("payload string").parquet(notifications)
    return start_notified_file_stream(events, landing, output, progress, interval)


def ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    progress: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest new CSV files from a landing directory; with --interval, keep polling for more."""
    return loads.start_landing_folder_stream(
        spark, landing, output, progress, interval, files_per_batch
    )


def follow(
    spark: SparkSession,
    table: str,
    data: str,
    output: str,
    progress: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update a table from a dataset's new files; with --interval, keep polling.

    --table is one of announced-uploads, hourly-verdicts, load-requests, delivery-bursts,
    state-totals, revisions and outlier-alerts.
    """

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, data, name, files_per_batch)

    sink_args = (output, progress, interval)
    match table:
        case "announced-uploads":
            return loads.start_announced_upload_stream(
                read_stream(ARRIVAL_EVENTS), data, *sink_args
            )
        case "hourly-verdicts":
            return notifications.start_hourly_validation_stream(
                read_stream(ARRIVAL_EVENTS), *sink_args
            )
        case "load-requests":
            return notifications.start_load_request_stream(
                read_stream(ARRIVAL_EVENTS), *sink_args
            )
        case "delivery-bursts":
            return notifications.start_delivery_burst_stream(
                read_stream(ARRIVAL_EVENTS), *sink_args
            )
        case "state-totals":
            return providers.start_state_total_stream(
                read_stream(PROVIDER_RAW), *sink_args
            )
        case "revisions":
            return providers.start_revision_stream(
                read_stream(PROVIDER_REVISIONS), *sink_args
            )
        case "outlier-alerts":
            history_df = read_table(spark, data, PROVIDER_RAW)
            return providers.start_outlier_alert_stream(
                read_stream(PROVIDER_REVISIONS), history_df, *sink_args
            )
    raise SystemExit(f"There is no streamed table named {table}; see follow --help")


ALL = (
    query,
    load,
    report,
    extract,
    profile,
    clean_export,
    validate,
    checked_load,
    landing_reports,
    reload,
    quarantine_lines,
    check_quality,
    load_revisable,
    merge_revisions,
    repair,
    compact,
    cube,
    publish,
    history,
    load_notified,
    ingest,
    follow,
)
