"""Tables stored as Parquet directories with an explicit schema."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from costward.schema import PROCESSED_TYPES, STATE
from costward.sources.catalog import register_parquet, qualified_table_name
from costward.sources.publishing import Publisher, everything, nothing
from costward.storage import Storage

# Exceptions raised by a failed Spark job or file operation.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)
# Spark's placeholder for a null or empty value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with the given column ``types``, optionally partitioned.

    The explicit schema keeps an empty table readable and stops Spark from inferring a numeric type
    for partition values such as "06".

    With ``rebalance``, writes shuffle rows by the partition columns and split large partitions
    across tasks. Otherwise every task could write a small file to every partition. Disable it to
    avoid the shuffle when each task already holds rows for only a few partitions.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    partition_by: Sequence[str] = ()
    rebalance: bool = True

    @classmethod
    def shaped_like(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> "ParquetTable":
        """Return a table at ``path`` with the same schema as ``df``."""
        return cls(df.sparkSession, path, dict(df.dtypes), partition_by)

    @property
    def publisher(self) -> Publisher:
        return Publisher(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        if not Storage(self.spark, self.path).exists(self.path):
            null_columns = [
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in self.types.items()
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        self.publisher.finish_pending()
        return (
            self.spark.read.schema(self._columns).parquet(self.path).select(*self.types)
        )

    def register(self, database: str, table: str) -> DataFrame:
        """Register or refresh the table and its partitions, then read it from the catalog."""
        self.publisher.finish_pending()
        qualified_name = qualified_table_name(database, table)
        register_parquet(
            self.spark, qualified_name, self.path, self._columns, self.partition_by
        )
        return self.spark.table(qualified_name).select(*self.types)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self.publisher.finish_pending()
        self._writer(df).mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, change_id: str) -> None:
        """Append ``df`` idempotently, skipping the write if ``change_id`` was already applied."""
        self._apply(df, nothing, change_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._apply(df, everything)

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection[str | int | None],
        change_id: str | None = None,
    ) -> None:
        """Overwrite the top-level partitions matching ``values`` with ``df``."""
        partition_values = {None if value is None else str(value) for value in values}
        self._apply(
            df, lambda name: parse_partition_value(name) in partition_values, change_id
        )

    def stage(self, df: DataFrame) -> "ParquetTable":
        """Write ``df`` to a staging path hidden from readers, to be validated and published."""
        staging_path = self.publisher.new_staging_path()
        self._writer(df).parquet(staging_path)
        return ParquetTable(self.spark, staging_path, self.types, self.partition_by)

    def check_writable(self) -> None:
        """Stage a test file. If this also raises, a failed write was not caused by its data."""
        self.spark.range(1, numPartitions=1).write.parquet(
            self.publisher.new_staging_path()
        )

    def _apply(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        change_id: str | None = None,
    ) -> None:
        if change_id is None or not self.publisher.has_applied(change_id):
            self.publisher.publish(self.stage(df).path, should_replace, change_id)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.types)
        if df.dtypes != list(self.types.items()):
            raise TypeError(
                f"{self.path} holds {dict(self.types)}, not {dict(df.dtypes)}"
            )
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        return df.write.partitionBy(*self.partition_by)

    @property
    def _columns(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())


def processed_table(
    spark: SparkSession, path: str, extra_types: Mapping[str, str] | None = None
) -> ParquetTable:
    """Return the table of cleaned and flagged provider rows, partitioned by state."""
    return ParquetTable(
        spark, path, {**PROCESSED_TYPES, **(extra_types or {})}, [STATE]
    )


def open_processed_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open an existing processed table, including any extra columns found in its files."""
    Publisher(spark, path).finish_pending()
    stored_types = dict(spark.read.parquet(path, mergeSchema=True).dtypes)
    return processed_table(spark, path, {**stored_types, **PROCESSED_TYPES})


def overwrite_table(df: DataFrame, path: str) -> ParquetTable:
    """Overwrite the table at ``path`` with ``df``."""
    table = ParquetTable.shaped_like(df, path)
    table.replace(df)
    return table


def partition_folder(column: str, value: str | None) -> str:
    """Return the Hive-style partition directory name for ``column`` and ``value``."""
    return f"{column}={quote(value, safe='') if value else _NULL_PARTITION}"


def parse_partition_value(dir_name: str) -> str | None:
    """Parse the partition value from a ``column=value`` directory name."""
    value = unquote(dir_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value
