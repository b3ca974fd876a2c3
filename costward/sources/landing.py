"""List the uploaded files in the landing area and read them as lines of text.

A landing directory is laid out as ``<bucket>/<key>``. Every file in it counts as an upload, even a
hidden one, so in-progress uploads must be staged elsewhere or not yet end in ``.csv``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.verdicts import CSV_SUFFIX
from costward.operators.joins import Lookup
from costward.sources.dataset import (
    LANDING_FILES,
    LANDING_LINES,
    read_table,
    table_path,
)
from costward.sources.folders import Folder
from costward.storage import Storage
from costward.workspace import (
    materialize,
    materialize_as_table,
    clone_session,
    create_local_df,
)

_UPLOAD_COLUMNS = ("file_id", "bucket_name", "object_key", "size_bytes", "uploaded_at")
# Matches paths that Spark's file source skips. Spark treats a name containing "=" as a partition.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z)|_(common_)?metadata|[^/]*\._COPYING_/)"


@dataclass(frozen=True)
class Landing:
    """The metadata, text content and read errors of a set of uploads.

    ``uploads`` has ``file_id``, ``bucket_name``, ``object_key``, ``size_bytes`` and
    ``uploaded_at``. ``lines`` has ``file_id``, ``line_text`` and ``line_no``, which orders the
    lines of a file but may have gaps. ``errors`` has the ``file_id`` and the ``error`` of each
    upload that could not be read in full.
    """

    uploads: DataFrame
    lines: DataFrame
    errors: DataFrame


def open_landing(
    spark: SparkSession, location: str, allow_errors: bool = False
) -> Landing:
    """Read the uploads at ``location``, either a dataset with landing tables or a directory.

    In a directory, only CSV files are opened. An unreadable file raises an error unless
    ``allow_errors`` is set, in which case the caller must check ``errors``.
    """
    if _has_landing_tables(spark, location):
        return read_landing_tables(spark, location)
    folder = Folder.at(spark, location)
    landing = read_landing_files(folder, _as_uploads(folder.list_files(spark)))
    if not allow_errors:
        _raise_on_read_error(landing.errors)
    return landing


def list_uploads(spark: SparkSession, location: str) -> DataFrame:
    """List the uploads at ``location`` without opening them."""
    if _has_landing_tables(spark, location):
        return read_table(spark, location, LANDING_FILES)
    files_df = Folder.at(spark, location).list_files(spark)
    _raise_on_read_error(files_df)
    return _as_uploads(files_df).select(*_UPLOAD_COLUMNS)


def read_landing_tables(spark: SparkSession, data_dir: str) -> Landing:
    """Read uploads from a dataset's ``landing_files`` and ``landing_lines`` tables."""
    table_dfs = (
        read_table(spark, data_dir, name) for name in (LANDING_FILES, LANDING_LINES)
    )
    return Landing(
        *table_dfs, errors=create_local_df(spark, [], "file_id bigint, error string")
    )


def read_landing_files(folder: Folder, uploads_df: DataFrame) -> Landing:
    """Snapshot the CSV files in ``uploads_df``, which must also have ``path`` and ``error``.

    Large files are split across tasks, and their lines are numbered from 1 without a sort.
    Validation and loading both use the snapshot, so a file cannot change between those steps.
    """
    blocks_df = folder.read_blocks(
        uploads_df.filter(F.col("path").endswith(CSV_SUFFIX))
    )
    exploded_lines = F.posexplode_outer("lines").alias("in_block", "line_text")
    snapshot_df = materialize_as_table(
        blocks_df.select("file_id", "block_start", "error", exploded_lines)
    )
    lines_df = snapshot_df.filter(F.col("line_text").isNotNull())
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    line_counts_df = lines_df.groupBy("file_id", "block_start").count()
    offsets_df = line_counts_df.withColumn(
        "first_line_no", cumulative_count - F.col("count") + 1
    )
    line_no = (F.col("first_line_no") + F.col("in_block")).alias("line_no")
    joined_df = Lookup(offsets_df, ["file_id", "block_start"]).attach_to(lines_df)
    errors_df = (
        snapshot_df.select("file_id", "error")
        .union(uploads_df.select("file_id", "error"))
        .dropna()
    )
    return Landing(
        uploads_df.select(*_UPLOAD_COLUMNS),
        joined_df.select("file_id", line_no, "line_text"),
        errors_df.groupBy("file_id").agg(F.min("error").alias("error")),
    )


def with_file_ids(files_df: DataFrame) -> DataFrame:
    """Add a ``file_id`` that increases with ``path``, materializing the rows to keep it stable."""
    file_id = F.monotonically_increasing_id() + 1
    return materialize(files_df.sort("path").withColumn("file_id", file_id))


def stream_csv_lines(
    spark: SparkSession, source_dirs: Sequence[str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from CSV files as they arrive in ``source_dirs``. Other files are not opened."""
    # By default Spark starts a task per file just to look up the sizes of a batch's files.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    session = clone_session(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    )
    # By default Spark also skips files a week older than the newest, which can affect copied files.
    reader = session.readStream.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{CSV_SUFFIX}", maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reduce(
        DataFrame.union,
        (select_lines_with_location(reader.text(path)) for path in source_dirs),
    )


def copy_hidden_files(spark: SparkSession, landing_dir: str, target: str) -> None:
    """Copy CSV files that :func:`stream_csv_lines` would skip to non-hidden names in ``target``."""
    Storage(spark, target).make_folder(target)
    folder = Folder.at(spark, landing_dir)
    path = F.col("path")
    hidden_df = folder.list_files(spark).filter(
        path.endswith(CSV_SUFFIX) & path.rlike(_HIDDEN_PATH_PATTERN)
    )
    folder.copy_files(hidden_df, Folder.at(spark, target))


def select_lines_with_location(text_df: DataFrame) -> DataFrame:
    """Select ``uri``, ``block_start`` and ``line_text`` from a Spark text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def _has_landing_tables(spark: SparkSession, location: str) -> bool:
    return Storage(spark, location).exists(table_path(location, LANDING_FILES))


def _as_uploads(files_df: DataFrame) -> DataFrame:
    """Add file IDs, bucket names and object keys. Top-level files get an empty bucket name."""
    parts = F.split("path", "/", 2)
    bucket = F.when(F.size(parts) == 2, parts[0]).otherwise("")
    location_columns = {"bucket_name": bucket, "object_key": F.element_at(parts, -1)}
    return with_file_ids(files_df).withColumns(location_columns)


def _raise_on_read_error(df: DataFrame) -> None:
    if error_row := df.filter(F.col("error").isNotNull()).first():
        raise OSError(error_row.error)
