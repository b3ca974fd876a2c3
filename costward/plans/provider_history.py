"""Year-over-year analysis of individual providers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.functions.numbers import exceeds
from costward.operators.history import latest_year, payments_in_years, yearly_payments
from costward.operators.joins import Lookup
from costward.schema import HIGH_COST_THRESHOLD, NPI, OUTLIER, PAYMENT, YEAR
from costward.sources.dataset import read_providers


def provider_payment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each provider's payment in the latest release as new, gone, up, down or same.

    The comparison is with the immediately preceding year. ``became_outlier`` flags providers that
    are high-cost in the latest year but were not in the previous one.
    """
    providers = read_providers(spark, data_dir)
    year = latest_year(providers)
    previous = F.col("previous_payment")
    latest = F.col("latest_payment")
    status = (
        F.when(previous.isNull(), "new")
        .when(latest.isNull(), "gone")
        .when(latest > previous, "up")
        .when(latest < previous, "down")
        .otherwise("same")
    )
    became_outlier = exceeds(latest, HIGH_COST_THRESHOLD) & ~exceeds(
        previous, HIGH_COST_THRESHOLD
    )
    payments = payments_in_years(
        providers, {"previous_payment": year - 1, "latest_payment": year}
    )
    return payments.withColumns(
        {
            "status": status,
            "payment_ratio": F.when(previous > 0, latest / previous),
            "became_outlier": became_outlier,
        }
    )


def persistent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers that are high-cost in multiple years, with their longest consecutive run.

    Runs are computed from outlier rows only. Other years are looked up just for those providers.
    """
    providers = read_providers(spark, data_dir)
    # Each window partition has one row per year, even if the provider has duplicate rows.
    provider_window = Window.partitionBy(NPI).orderBy(YEAR)
    run_start = F.max(F.when(~F.col("continues_run"), F.col(YEAR))).over(
        provider_window
    )
    outlier_lookup = Lookup(
        yearly_payments(providers.filter(OUTLIER))
        .withColumn(
            "continues_run",
            F.lag(YEAR).over(provider_window).eqNullSafe(F.col(YEAR) - 1),
        )
        .withColumn("run_length", F.col(YEAR) - run_start + 1)
        .groupBy(NPI)
        .agg(
            F.count("*").cast("int").alias("outlier_years"),
            F.min(YEAR).alias("first_outlier_year"),
            F.max(YEAR).alias("last_outlier_year"),
            F.max("run_length").alias("longest_run"),
            MoneySum.of(PAYMENT).rounded_total().alias("outlier_payment"),
        )
        .filter(F.col("outlier_years") >= 2),
        [NPI],
    )
    payment_history = yearly_payments(outlier_lookup.attach_to(providers, "left_semi"))
    years_paid = payment_history.groupBy(NPI).agg(
        F.count("*").cast("int").alias("years_paid")
    )
    return years_paid.join(outlier_lookup.facts, NPI)
