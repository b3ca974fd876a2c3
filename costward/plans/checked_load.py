"""The checked load: for each bucket, validate, load, verify, publish and record the outcome.

Each bucket is a separate run that succeeds or fails as a whole. The runs share data scans, so the
cost does not grow with the number of buckets. A bucket's rows are written to staging and replace
its previous output only after they have been read back and checked (write-audit-publish).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.numbers import exceeds
from costward.operators.cleaning import clean_for_load
from costward.operators.joins import Lookup
from costward.operators.uploads import get_accepted_files, parse_provider_records
from costward.operators.validation import is_accepted
from costward.schema import (
    FAILED,
    HIGH_COST_THRESHOLD,
    OUTLIER,
    PAYMENT,
    PERCENTAGES,
    STATE,
    SUCCEEDED,
)
from costward.sources.landing import Landing, open_landing
from costward.sources.publishing import everything, new_change_id
from costward.sources.tables import (
    JOB_ERRORS,
    ParquetTable,
    partition_folder,
    processed_table,
)
from costward.workspace import (
    materialize,
    materialize_as_table,
    scratch_folder,
    create_local_df,
)

log = logging.getLogger(__name__)

_REPORT_TYPES = {
    "bucket_name": "string",
    "status": "string",
    "failed_stage": "string",
    "files_accepted": "bigint",
    "files_rejected": "bigint",
    "rows_written": "bigint",
    "outliers": "bigint",
}


@dataclass
class _BucketRun:
    """Load status and metrics for one bucket."""

    number: int
    bucket_name: str | None
    files_accepted: int
    files_rejected: int
    rows_written: int = 0
    outliers: int = 0
    is_published: bool = False
    failed_stage: str | None = None
    message: str = "The load succeeded."

    @property
    def status(self) -> str:
        return FAILED if self.failed_stage else SUCCEEDED

    def fail(self, stage: str, cause: object) -> None:
        self.failed_stage, self.message = stage, f"The run failed at {stage}: {cause}"
        log.warning("%s: %s", self.bucket_name, self.message)


def run_checked_load(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Load every bucket at ``landing`` into its own table under ``output``; return the report.

    A run fails at ``validation`` if no file is accepted, at ``load`` if an accepted file cannot be
    read, lacks a core column or cannot be written, at ``quality_check`` if the staged rows do not
    match the parsed records, and at ``publish`` if they cannot be moved into place. Failures are
    reported, not raised, and each run appends one row to :func:`load_status_table`. If the landing
    area's buckets cannot be listed, a single failed run is recorded with a null bucket name.
    """
    runs = [_BucketRun(0, None, 0, 0)]
    try:
        landing_area = open_landing(spark, landing, allow_errors=True)
        runs = _init_runs(landing_area.uploads)
        files = materialize(
            get_accepted_files(landing_area.uploads, landing_area.lines)
        )
        _fail_invalid_runs(runs, landing_area, files)
        if valid_runs := [run for run in runs if not run.failed_stage]:
            _load(valid_runs, files, landing_area.lines, output)
    except JOB_ERRORS as error:
        for run in runs:
            if not (run.failed_stage or run.is_published):
                run.fail("load" if run.files_accepted else "validation", error)
    return _write_load_statuses(spark, runs, output)


def bucket_table(spark: SparkSession, output: str, bucket_name: str) -> ParquetTable:
    """Return the processed table for a bucket."""
    return processed_table(
        spark, f"{output}/{partition_folder('bucket_name', bucket_name)}"
    )


def load_status_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table that logs load successes and failures for alerting."""
    detail_types = {
        "message": "string",
        "load_id": "string",
        "finished_at": "timestamp",
    }
    return ParquetTable(
        spark, f"{output}/_notices/log", {**_REPORT_TYPES, **detail_types}
    )


def checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checked load for every bucket and report which runs succeeded."""
    return run_checked_load(spark, data_dir, scratch_folder(spark, "checked"))


def _init_runs(uploads: DataFrame) -> list[_BucketRun]:
    file_counts = uploads.groupBy("bucket_name").agg(
        F.count_if(is_accepted()), F.count_if(~is_accepted())
    )
    # Safe to collect: there is one row per bucket, regardless of the number of files.
    return [
        _BucketRun(number, *row) for number, row in enumerate(file_counts.collect())
    ]


def _fail_invalid_runs(
    runs: Sequence[_BucketRun], landing_area: Landing, files: DataFrame
) -> None:
    """Fail runs that have an unreadable file, an invalid header or no accepted files."""
    header_error = F.format_string("the header of %s lacks core columns", "object_key")
    unreadable = landing_area.uploads.join(landing_area.errors, "file_id")
    errors = unreadable.select("bucket_name", F.lit(0).alias("order"), "error").union(
        files.filter(~F.col("loadable")).select("bucket_name", F.lit(1), header_error)
    )
    first_errors = dict(
        errors.groupBy("bucket_name").agg(F.min(F.struct("order", "error"))).collect()
    )
    for run in runs:
        if run.bucket_name in first_errors:
            run.fail("load", first_errors[run.bucket_name].error)
        elif not run.files_accepted:
            run.fail("validation", "no file was accepted")


def _load(
    runs: Sequence[_BucketRun], files: DataFrame, lines: DataFrame, output: str
) -> None:
    """Load the files of ``runs``, parsing them once for both the write and the quality check."""
    run_numbers = [(run.bucket_name, run.number) for run in runs]
    runs_df = create_local_df(
        files.sparkSession, run_numbers, "bucket_name string, run int"
    )
    run_files = Lookup(runs_df, ["bucket_name"]).attach_to(files)
    records = parse_provider_records(run_files, lines, keep=["run"]).drop(
        "file_id", "line_no"
    )
    _write_and_publish(runs, materialize_as_table(records), output)


def _write_and_publish(
    runs: Sequence[_BucketRun], records: DataFrame, output: str
) -> None:
    """Stage, check and publish ``runs`` as one batch.

    If staging raises an error, bisect the batch to isolate the failing runs, unless the output
    location is not writable at all.
    """
    cleaned = clean_for_load(records, keep=["run"])
    table = ParquetTable.shaped_like(cleaned, output, ["run", STATE])
    try:
        staged = table.stage(cleaned)
        metrics = {
            row.run: row
            for row in _compute_load_metrics(staged.read(), records).collect()
        }
    except JOB_ERRORS as error:
        if len(runs) == 1:
            runs[0].fail("load", error)
            return
        table.check_writable()
        for batch in (runs[: len(runs) // 2], runs[len(runs) // 2 :]):
            in_batch = F.col("run").between(batch[0].number, batch[-1].number)
            _write_and_publish(batch, records.filter(in_batch), output)
        return
    for run in runs:
        _, expected, written, outliers, invalid = metrics.get(
            run.number, (None, 0, 0, 0, 0)
        )
        if written != expected or invalid:
            run.fail(
                "quality_check",
                f"{written} of {expected} rows stored, {invalid} unclean",
            )
            continue
        try:
            publisher = bucket_table(table.spark, output, run.bucket_name).publisher
            publisher.publish(f"{staged.path}/run={run.number}", everything)
        except JOB_ERRORS as error:
            run.fail("publish", error)
        else:
            run.rows_written, run.outliers, run.is_published = written, outliers, True


def _compute_load_metrics(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Count each run's source records, written rows, outliers and rows failing quality checks."""
    has_null_percentage = F.greatest(*(F.col(name).isNull() for name in PERCENTAGES))
    has_flag_mismatch = ~F.col(OUTLIER).eqNullSafe(
        exceeds(PAYMENT, HIGH_COST_THRESHOLD)
    )
    staged_counts = staged.groupBy("run").agg(
        F.count("*").alias("written"),
        F.count_if(OUTLIER).alias("outliers"),
        F.count_if(has_null_percentage | has_flag_mismatch).alias("unclean"),
    )
    return records.groupBy("run").count().join(staged_counts, "run", "full").fillna(0)


def _write_load_statuses(
    spark: SparkSession, runs: Sequence[_BucketRun], output: str
) -> DataFrame:
    load_id = new_change_id()
    status_table = load_status_table(spark, output)
    column_types = {**_REPORT_TYPES, "message": "string"}
    statuses = create_local_df(
        spark,
        [[getattr(run, name) for name in column_types] for run in runs],
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )
    load_metadata = {"load_id": F.lit(load_id), "finished_at": F.current_timestamp()}
    status_table.append(statuses.withColumns(load_metadata))
    return (
        status_table.read().filter(F.col("load_id") == load_id).select(*_REPORT_TYPES)
    )
