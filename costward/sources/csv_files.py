"""Read and write CSV files that share a header, round-tripping string values losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.operators.cleaning import MissingColumnsError
from costward.sources.csv_records import csv_records
from costward.sources.dataset import lowercase_column_names
from costward.sources.landing import select_lines_with_location
from costward.sources.publishing import Publisher, everything

# By default Spark escapes quotes with a backslash, drops NUL from quoted text and trims on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_options(multiline: bool = True) -> dict[str, str]:
    """Return the Spark CSV reader options used by :func:`read_csv`."""
    options = {**_DIALECT, "enforceSchema": False, "multiLine": multiline}
    return {name: str(value) for name, value in options.items()}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    infer_types: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, using the lowercased header as column names.

    ``columns`` selects columns by name and raises if any are missing. Values are strings unless
    ``infer_types`` is set, which costs an extra pass. Mismatched headers raise an error instead of
    producing misaligned columns. Files larger than ``spark.sql.files.maxPartitionBytes`` are split
    across tasks without changing the result. If no value contains a line break, disable
    ``multiline`` to skip the pass that finds record boundaries in those files.
    """
    reader = spark.read.options(**read_options(multiline))
    if multiline and _has_large_files(spark, path):
        df = lowercase_column_names(_read_in_blocks(spark, path, infer_types))
    else:
        df = lowercase_column_names(reader.csv(path, inferSchema=infer_types))
    if columns is None:
        return df
    requested_columns = [name.lower() for name in columns]
    if missing_columns := [
        name for name in requested_columns if name not in df.columns
    ]:
        raise MissingColumnsError(missing_columns)
    return df.select(*requested_columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, replacing any previous export only once fully staged."""
    publisher = Publisher(df.sparkSession, path)
    staging_path = publisher.new_staging_path()
    df.write.options(**_DIALECT).csv(staging_path)
    publisher.publish(staging_path, everything)


def _has_large_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the maximum partition size, without reading its content.

    Splitting smaller files costs more than it saves. Partitioned directories return False so they
    are left to Spark's reader, which discovers the partition columns.
    """
    files_df = spark.read.format("binaryFile").load(path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    large_files_df = files_df.select("length").filter(
        F.col("length") > max_partition_bytes
    )
    return files_df.columns[-1] == "content" and not large_files_df.isEmpty()


def _read_in_blocks(spark: SparkSession, path: str, infer_types: bool) -> DataFrame:
    """Read CSV in parallel blocks, matching Spark's one-task-per-file multiline reader."""
    headers_df, body_df = csv_records(
        select_lines_with_location(spark.read.text(path, lineSep="\n"))
    )
    options = {
        **read_options(multiline=False),
        "header": "false",
        "enforceSchema": "true",
    }
    schema = spark.read.options(**read_options()).csv(path).schema
    parsed_record = F.from_csv("record", F.lit(schema.json()), options)
    parsed_headers_df = headers_df.withColumn("record", F.lower("record")).select(
        parsed_record
    )
    if len(distinct_headers := parsed_headers_df.distinct().take(2)) > 1:
        raise ValueError(
            f"The headers under {path} differ: {[list(row[0]) for row in distinct_headers]}"
        )
    if infer_types:
        # Only the JVM reader can parse CSV text from a DataFrame.
        java_dataset = getattr(body_df._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        reader = spark.read.options(**options, inferSchema=True)
        inferred_df = DataFrame(reader._jreader.csv(java_dataset), spark)
        parsed_record = F.from_csv(
            "record", F.lit(inferred_df.toDF(*schema.names).schema.json()), options
        )
    return body_df.select(F.inline(F.array(parsed_record)))
