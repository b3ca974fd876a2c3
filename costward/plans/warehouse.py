"""Publish the processed table as a star schema for dashboards.

The warehouse is a database in Spark's catalog, so it is available to any Spark SQL client or tool
sharing the metastore. All tables are staged and audited against the source first
(write-audit-publish); a failed audit leaves the dashboards on the previous load.
"""

import dataclasses

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.operators.joins import Lookup
from costward.operators.summaries import cost_cube, cost_measures, outlier_count
from costward.plans.corrections import load_revisable, revisable_table
from costward.schema import NAME, NPI, PAYMENT, SPECIALTY, STATE, YEAR
from costward.sources.catalog import (
    create_database,
    read_catalog_table,
    create_scratch_database,
)
from costward.sources.dataset import PROVIDER_RAW, read_table
from costward.sources.publishing import everything
from costward.sources.tables import ParquetTable
from costward.workspace import scratch_folder

FACT_TABLE = "fact_provider_year"
PROVIDER_DIM_TABLE = "dim_provider"
SPECIALTY_DIM_TABLE = "dim_specialty"
STATE_DIM_TABLE = "dim_state"
CUBE_TABLE = "agg_cost_cube"
_CODED_DIMENSIONS = {
    SPECIALTY_DIM_TABLE: ("specialty_key", SPECIALTY),
    STATE_DIM_TABLE: ("state_key", STATE),
}


class AuditError(RuntimeError):
    """Raised when staged tables fail source reconciliation or have duplicate dimension keys."""


def publish_warehouse(processed: DataFrame, database: str, location: str) -> None:
    """Rebuild the warehouse tables in ``database`` from processed rows that include the year.

    ``fact_provider_year`` has the measures of every row, partitioned by year. ``dim_provider``,
    ``dim_specialty`` and ``dim_state`` are its dimensions. ``agg_cost_cube`` holds the totals that
    most charts need. Surrogate keys are hashed from the values, so they are stable across loads.
    """
    spark = processed.sparkSession

    def stage(name: str, df: DataFrame, *partition_by: str) -> ParquetTable:
        return ParquetTable.shaped_like(df, f"{location}/{name}", partition_by).stage(
            df
        )

    keys = {key: _surrogate_key(column) for key, column in _CODED_DIMENSIONS.values()}
    staged = {
        CUBE_TABLE: stage(CUBE_TABLE, cost_cube(processed)),
        PROVIDER_DIM_TABLE: stage(
            PROVIDER_DIM_TABLE, _build_provider_dimension(processed)
        ),
    }
    for name, (key, column) in _CODED_DIMENSIONS.items():
        dimension = (
            staged[CUBE_TABLE].read().select(keys[key].alias(key), column).distinct()
        )
        staged[name] = stage(name, dimension)
    staged[FACT_TABLE] = stage(
        FACT_TABLE, processed.withColumns(keys).drop(NAME, SPECIALTY, STATE), YEAR
    )

    _audit_staged_tables(
        processed, {name: table.read() for name, table in staged.items()}
    )
    create_database(spark, database, location)
    # Publish the fact table last, so it never references a key that is not yet in the dimensions.
    for name, staged_table in staged.items():
        table = dataclasses.replace(staged_table, path=f"{location}/{name}")
        table.publisher.publish(staged_table.path, everything)
        table.register(database, name)


def dashboard_costs(spark: SparkSession, database: str) -> DataFrame:
    """Aggregate costs by year, state and specialty from the fact and dimension tables."""
    costs = (
        read_catalog_table(spark, database, FACT_TABLE)
        .groupBy(YEAR, "state_key", "specialty_key")
        .agg(*cost_measures(), outlier_count())
    )
    for name, (key, _) in _CODED_DIMENSIONS.items():
        costs = Lookup(read_catalog_table(spark, database, name), [key]).attach_to(
            costs
        )
    return costs.select(
        YEAR,
        STATE,
        SPECIALTY,
        "provider_count",
        "avg_payment",
        "total_payment",
        "outlier_count",
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a processed table, publish it to a new warehouse and return the dashboard metrics."""
    processed = revisable_table(spark, scratch_folder(spark, "processed"))
    load_revisable(processed, read_table(spark, data_dir, PROVIDER_RAW))
    database, location = create_scratch_database(spark, "warehouse")
    publish_warehouse(processed.read(), database, location)
    return dashboard_costs(spark, database)


def _surrogate_key(column: str) -> Column:
    """Return a non-null hash key, so inner joins keep rows with a null state or specialty."""
    return F.xxhash64(column, F.col(column).isNull())


def _build_provider_dimension(processed: DataFrame) -> DataFrame:
    """Return one row per provider with its latest non-null name and its first and last year."""
    year_and_name = F.when(F.col(NAME).isNotNull(), F.struct(YEAR, NAME))
    return (
        processed.filter(F.col(NPI).isNotNull())
        .groupBy(NPI)
        .agg(
            F.max(year_and_name)[NAME].alias(NAME),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
        )
    )


def _audit_staged_tables(processed: DataFrame, tables: dict[str, DataFrame]) -> None:
    def get_control_totals(df: DataFrame) -> Row:
        payment_sum = MoneySum.of(PAYMENT).subtotal().alias("paid")
        return df.agg(F.count("*").alias("rows"), payment_sum, outlier_count()).first()

    source_totals = get_control_totals(processed)
    fact_totals = get_control_totals(tables[FACT_TABLE])
    if source_totals != fact_totals:
        raise AuditError(
            f"{FACT_TABLE} holds {fact_totals}, but its source {source_totals}"
        )
    for name, (key, _) in _CODED_DIMENSIONS.items():
        if not tables[name].groupBy(key).count().filter(F.col("count") > 1).isEmpty():
            raise AuditError(f"Two members of {name} have the same key")
