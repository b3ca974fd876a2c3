"""Row-level data quality checks for the raw provider table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.csv_text import lower_case
from costward.functions.money import MoneySum
from costward.functions.numbers import finite
from costward.functions.reshape import unpivot_cases
from costward.operators.cleaning import select_core
from costward.operators.joins import Lookup
from costward.operators.summaries import total_payment
from costward.schema import (
    ALLOWED,
    CHARGED,
    CORE_TYPES,
    NPI,
    PAYMENT,
    PERCENTAGES,
    SERVICE_LIMIT,
    SERVICES,
    SPECIALTY,
    STATE,
    YEAR,
)
from costward.sources.dataset import PROVIDER_RAW, read_providers, read_table
from costward.sources.tables import overwrite_table
from costward.workspace import scratch_folder


def quality_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A null result does not count as a failure."""
    payment, allowed, charged, services = map(
        finite, (PAYMENT, ALLOWED, CHARGED, SERVICES)
    )
    percentages = [finite(name) for name in PERCENTAGES]
    return {
        "missing_id": F.col(NPI).isNull(),
        "bad_state": F.col(STATE).isNull() | ~F.col(STATE).rlike(r"\A[A-Z]{2}\z"),
        "missing_specialty": F.col(SPECIALTY).isNull() | (F.col(SPECIALTY) == ""),
        "missing_payment": payment.isNull(),
        "negative_payment": payment < 0,
        "payment_above_allowed": payment > allowed,
        "allowed_above_charged": allowed > charged,
        "bad_services": (services < 0) | (services >= SERVICE_LIMIT),
        "bad_percentage": (F.least(*percentages) < 0)
        | (F.greatest(*percentages) > 100),
    }


def run_quality_check(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows that fail a rule to ``quarantine_path`` and count failures per year and rule.

    Quarantined rows are unchanged except for an added ``failed_rules`` array of rule names.
    """
    rules = quality_rules()
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    invalid = raw.filter(F.greatest(*rules.values())).withColumn(
        "failed_rules", failed_rules
    )
    quarantined = overwrite_table(invalid, quarantine_path).read()
    failures = quarantined.select(YEAR, F.explode("failed_rules").alias("rule_name"))
    keys = [YEAR, "rule_name"]
    return (
        raw.groupBy(YEAR)
        .agg(F.count("*").alias("rows_checked"))
        .withColumn("rule_name", F.explode(F.lit(list(rules))))
        .join(
            failures.groupBy(*keys).agg(F.count("*").alias("rows_failed")), keys, "left"
        )
        .fillna({"rows_failed": 0})
    )


def find_duplicate_providers(raw: DataFrame) -> DataFrame:
    """Find providers with multiple rows in a year and sum all but their largest payment."""
    finite_columns = {
        name: finite(name) for name, dtype in CORE_TYPES.items() if dtype == "double"
    }
    df = (
        select_core(raw, keep=[YEAR])
        .filter(F.col(NPI).isNotNull())
        .withColumns(finite_columns)
    )
    # Count on the keys alone, so full rows are shuffled only for the few duplicate keys.
    duplicate_keys = Lookup(
        df.groupBy(NPI, YEAR).count().filter("count > 1").drop("count"), [NPI, YEAR]
    )
    # Spark counts distinct versions by grouping on them first, which spreads the rows of a
    # skewed provider key across all tasks.
    version_count = F.count_distinct(F.struct(*CORE_TYPES))
    return (
        duplicate_keys.attach_to(df, "left_semi")
        .groupBy(NPI, YEAR)
        .agg(
            F.count("*").alias("row_count"),
            version_count.alias("version_count"),
            F.min(PAYMENT).alias("min_payment"),
            F.max(PAYMENT).alias("max_payment"),
            MoneySum.of(PAYMENT)
            .without(F.max(PAYMENT))
            .rounded_total()
            .alias("excess_payment"),
        )
    )


def provider_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each quality rule, per year."""
    raw = read_table(spark, data_dir, PROVIDER_RAW)
    return run_quality_check(raw, scratch_folder(spark, "quarantine"))


def duplicate_provider_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers duplicated within a year, whose extra rows inflate the reports."""
    return find_duplicate_providers(read_table(spark, data_dir, PROVIDER_RAW))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states and specialties that differ from a more common label only in case or padding.

    Reports match labels exactly, so a variant's payments are not counted under the canonical label.
    """
    labels = {
        "state": {"spelling": F.col(STATE)},
        "specialty": {"spelling": F.col(SPECIALTY)},
    }
    label_window = Window.partitionBy("scope", lower_case(F.trim("spelling")))
    canonical = F.first("spelling").over(
        label_window.orderBy(F.desc("provider_count"), "spelling")
    )
    return (
        read_providers(spark, data_dir)
        .select(PAYMENT, unpivot_cases("scope", labels))
        .groupBy("scope", "spelling")
        .agg(F.count("*").alias("provider_count"), total_payment())
        .withColumn("usual_spelling", canonical)
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )
