"""SCD Type 2 history of each provider's state and specialty, updated incrementally per release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.operators.cleaning import normalize
from costward.schema import NPI, PAYMENT, SPECIALTY, STATE, YEAR
from costward.sources.catalog import create_database, create_scratch_database
from costward.sources.dataset import PROVIDER_RAW, read_table
from costward.sources.tables import ParquetTable

HISTORY_TABLE = "provider_history"
_PERIOD_TYPES = {
    "version": "int",
    STATE: "string",
    SPECIALTY: "string",
    "first_year": "int",
    "last_year": "int",
    "change_reason": "string",
    "is_current": "boolean",
}


def history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of provider periods: consecutive years with the same state and specialty."""
    column_types = {NPI: "bigint", **_PERIOD_TYPES}
    return ParquetTable(spark, path, column_types, ["is_current"], rebalance=False)


def merge_release(history: ParquetTable, release: DataFrame, year: int) -> None:
    """Merge the release for ``year`` into the history by extending, closing and opening periods.

    Only the current partition is rewritten; closed periods are appended to the non-current one.
    Reapplying a year is a no-op, and a skipped year cannot be backfilled.
    """
    applied_years = [
        int(change_id) for change_id in history.publisher.applied_changes()
    ]
    if year in applied_years:
        return
    if year < max(applied_years, default=year):
        raise ValueError(f"The history already reaches past {year}")
    existing = history.read()
    current = existing.filter("is_current").select(
        NPI, F.struct(*_PERIOD_TYPES).alias("old")
    )
    closed = (
        existing.filter("NOT is_current")
        .groupBy(NPI)
        .agg(F.max("version").alias("ended"))
    )
    joined = (
        _deduplicate_release(release)
        .join(closed, NPI, "left")
        .join(current, NPI, "full")
    )
    periods = joined.select(
        NPI, F.inline(F.array_compact(_build_updated_periods(year)))
    )
    history.replace_partitions(periods, ["true"], change_id=str(year))


def run_history_update(raw: DataFrame, database: str, location: str) -> DataFrame:
    """Merge each year of ``raw``, oldest first, into ``database.provider_history``; return it."""
    create_database(raw.sparkSession, database, location)
    history = history_table(raw.sparkSession, f"{location}/{HISTORY_TABLE}")
    for (year,) in sorted(raw.select(YEAR).distinct().collect()):
        merge_release(history, raw.filter(F.col(YEAR) == year), year)
    if not history.publisher.applied_changes():
        history.append(history.read())
    return history.register(database, HISTORY_TABLE)


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's state and specialty periods, with the reason for each change."""
    raw = read_table(spark, data_dir, PROVIDER_RAW)
    return run_history_update(raw, *create_scratch_database(spark, "history"))


def _deduplicate_release(release: DataFrame) -> DataFrame:
    """Keep each provider's highest-payment row as ``new``; break ties by state, then specialty."""
    sort_keys = [(-F.col(PAYMENT)).alias("saving"), F.col(STATE), F.col(SPECIALTY)]
    nulls_last = [expr for key in sort_keys for expr in (key.isNull(), key)]
    df = normalize(release.select(NPI, PAYMENT, STATE, SPECIALTY)).filter(
        F.col(NPI).isNotNull()
    )
    return df.groupBy(NPI).agg(F.min(F.struct(*nulls_last)).alias("new"))


def _build_updated_periods(year: int) -> Column:
    """Build an array of the extended or closed ``old`` period and a new one; either may be null."""
    old, new = F.col("old"), F.col("new")
    state_changed, specialty_changed = (
        ~old[name].eqNullSafe(new[name]) for name in (STATE, SPECIALTY)
    )
    last_version = F.coalesce(old["version"], "ended", F.lit(0))
    reason = (
        F.when(last_version == 0, "new")
        .when(~old["last_year"].eqNullSafe(year - 1), "returned")
        .when(state_changed & specialty_changed, "both")
        .when(state_changed, "state")
        .when(specialty_changed, "specialty")
    )
    values = [last_version + 1, new[STATE], new[SPECIALTY], year, year, reason, True]
    new_period = F.struct(
        *(F.lit(value).alias(name) for name, value in zip(_PERIOD_TYPES, values))
    )
    extended = F.when(
        new.isNotNull() & reason.isNull(), old.withField("last_year", F.lit(year))
    )
    return F.array(
        extended.otherwise(old.withField("is_current", F.lit(False))),
        F.when(new.isNotNull() & reason.isNotNull(), new_period),
    )
