"""Read datasets: directories with one ``<name>.parquet`` file or subdirectory per input table."""

from pyspark.sql import DataFrame, SparkSession

from costward.operators.cleaning import flag_above, normalize
from costward.storage import Storage

PROVIDER_RAW = "provider_raw"
PROVIDER_REVISIONS = "provider_revisions"
PROVIDER_AUDITS = "provider_audits"
LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
ARRIVAL_EVENTS = "arrival_events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table and lowercase its column names."""
    return lowercase_column_names(spark.read.parquet(table_path(data_dir, name)))


def read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw provider table for reporting, nulling invalid values and flagging outliers."""
    return flag_above(normalize(read_table(spark, data_dir, PROVIDER_RAW)))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, using the schema of the existing files."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not Storage(spark, path).is_folder(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return lowercase_column_names(reader.parquet(path))
