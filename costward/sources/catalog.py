"""Register directories as external tables in the Spark catalog.

Locations are made absolute first, because the catalog would otherwise resolve them against its
warehouse or database directory.
"""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import SplitResult, urlsplit

from pyspark.sql import DataFrame, SparkSession

from costward.sources.csv_files import read_csv, read_options
from costward.storage import Storage
from costward.workspace import scratch_folder


def qualified_table_name(database: str, table: str) -> str:
    """Return the qualified table name, quoted for use in SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table, splitting large CSV files registered by :func:`register_source`."""
    qualified_name = qualified_table_name(database, table)
    metadata = _describe_table(spark, qualified_name)
    location = metadata.get("location")
    if metadata.get("storage_properties") == {**read_options(), "path": location}:
        return read_csv(spark, location)
    return spark.table(qualified_name)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if it does not exist."""
    quoted_path = _quote_literal(Storage(spark, location).absolute(location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {quoted_path}"
    )


def create_scratch_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Create an empty database for temporary tables and return its name and location."""
    database = f"costward_{uuid.uuid4().hex}"
    location = scratch_folder(spark, purpose)
    create_database(spark, database, location)
    return database, location


def register_source(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    file_format: str = "parquet",
) -> None:
    """Register Parquet or CSV source data as a new table, taking the schema from its files."""
    qualified_name = qualified_table_name(database, table)
    storage = Storage(spark, path)
    options = read_options() if file_format == "csv" else {}
    spark.catalog.createTable(
        qualified_name, storage.absolute(path), source=file_format, **options
    )
    if any("=" in child for child in storage.names(path)):
        spark.catalog.recoverPartitions(qualified_name)


def register_parquet(
    spark: SparkSession,
    name: str,
    path: str,
    schema_ddl: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as table ``name``, or refresh the existing table.

    The catalog does not detect files and partitions written directly to the path, so call this
    again after every write.
    """
    if spark.catalog.tableExists(name):
        _require_location(spark, name, path)
    else:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        quoted_path = _quote_literal(Storage(spark, path).absolute(path))
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {quoted_path}"
        )
    if partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _require_location(spark: SparkSession, name: str, path: str) -> None:
    location = _describe_table(spark, name).get("location")
    if location is None or _resolve_uri(spark, location) != _resolve_uri(spark, path):
        raise ValueError(f"{name} already exists and does not point to {path}")


def _resolve_uri(spark: SparkSession, path: str) -> SplitResult:
    return urlsplit(Storage(spark, path).uri(path))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
