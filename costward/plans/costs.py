"""Cost and utilisation reports by state, specialty and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.operators.factors import cost_factors
from costward.operators.joins import join_on
from costward.operators.quantiles import exact_median
from costward.operators.summaries import (
    cost_cube,
    cost_measures,
    top_per_group,
    top_providers,
    total_payment,
)
from costward.schema import (
    ALLOWED,
    BENEFICIARIES,
    CHARGED,
    NAME,
    NPI,
    PAYMENT,
    SERVICES,
    SPECIALTY,
    STATE,
    YEAR,
)
from costward.sources.dataset import read_providers
from costward.sources.tables import overwrite_table
from costward.workspace import scratch_folder


def run_cost_cube(providers: DataFrame, output: str) -> DataFrame:
    """Overwrite the dashboard table at ``output`` with the provider cost cube and return it."""
    return overwrite_table(cost_cube(providers), output).read()


def cost_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, payments and outliers by year, state and specialty, with all subtotals."""
    return run_cost_cube(read_providers(spark, data_dir), scratch_folder(spark, "cube"))


def top_specialties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties by average payment in each state."""
    summary = (
        read_providers(spark, data_dir).groupBy(STATE, SPECIALTY).agg(*cost_measures())
    )
    return top_per_group(summary, [STATE], "avg_payment", SPECIALTY).select(
        STATE, "position", SPECIALTY, "provider_count", "avg_payment", "total_payment"
    )


def top_providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct providers by payment for each state and year."""
    ranked = top_providers(read_providers(spark, data_dir), [YEAR, STATE])
    return ranked.select(YEAR, STATE, "position", NPI, NAME, PAYMENT)


def utilization_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute services per beneficiary and payment per beneficiary and per service by specialty.

    Each is a ratio of sums over rows with a non-null payment and positive beneficiary and service
    counts, so that every ratio covers the same providers. Service counts are not truncated.
    """
    is_active = (
        F.col(PAYMENT).isNotNull() & (F.col(BENEFICIARIES) > 0) & (F.col(SERVICES) > 0)
    )
    beneficiaries = F.sum(BENEFICIARIES)
    services = F.sum(SERVICES)
    payment_sum = MoneySum.of(PAYMENT).total()
    return (
        read_providers(spark, data_dir)
        .filter(is_active)
        .groupBy(SPECIALTY)
        .agg(
            F.count("*").alias("provider_count"),
            beneficiaries.alias("total_benes"),
            services.alias("total_services"),
            (services / beneficiaries).alias("services_per_bene"),
            (payment_sum / beneficiaries).alias("payment_per_bene"),
            (payment_sum / services).alias("payment_per_service"),
        )
    )


def charge_to_payment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specialty's charges and payments relative to the allowed amount.

    Rows must have all three amounts and a positive allowed amount. ``markup`` is a ratio of sums,
    which large providers dominate; ``median_markup`` is the median of the per-row ratios.
    """
    providers = (
        read_providers(spark, data_dir)
        .dropna(subset=[CHARGED, PAYMENT])
        .filter(F.col(ALLOWED) > 0)
    )
    totals = providers.groupBy(SPECIALTY).agg(
        F.count("*").alias("provider_count"),
        MoneySum.of(CHARGED).rounded_total().alias("total_charged"),
        MoneySum.of(ALLOWED).rounded_total().alias("total_allowed"),
        total_payment(),
        (F.sum(CHARGED) / F.sum(ALLOWED)).alias("markup"),
        (F.sum(PAYMENT) / F.sum(ALLOWED)).alias("paid_share"),
    )
    medians = exact_median(
        providers, F.col(CHARGED) / F.col(ALLOWED), [SPECIALTY], "median_markup"
    )
    return join_on(totals, medians, [SPECIALTY], "left")


def mix_adjusted_state_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's payments with the cost of its specialty mix at national averages.

    A ``cost_index`` above 1 means the state costs more than expected for its specialty mix.
    """
    subtotals = (
        read_providers(spark, data_dir)
        .filter(F.col(PAYMENT).isNotNull())
        .groupBy(YEAR, SPECIALTY, STATE)
        .agg(MoneySum.of(PAYMENT).subtotal().alias("paid"))
    )
    national_mean = MoneySum.of_subtotals(
        "paid", Window.partitionBy(YEAR, SPECIALTY)
    ).mean()
    actual = MoneySum.of_subtotals("paid")
    expected = F.sum("expected")
    return (
        subtotals.withColumn("expected", national_mean * F.col("paid.count"))
        .groupBy(STATE)
        .agg(
            actual.count.alias("provider_count"),
            actual.rounded_total().alias("total_payment"),
            expected.alias("expected_payment"),
            F.try_divide(actual.total(), expected).alias("cost_index"),
        )
    )


def specialty_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specialty's yearly average, median and total payment, and year-over-year growth.

    ``total_ratio`` divides the total by the previous year's, and is null if that year is missing.
    """
    providers = read_providers(spark, data_dir)
    keys = [SPECIALTY, YEAR]
    summary = providers.groupBy(*keys).agg(*cost_measures())
    medians = exact_median(providers, PAYMENT, keys, "median_payment")
    prior_year_window = Window.partitionBy(SPECIALTY).orderBy(YEAR).rangeBetween(-1, -1)
    growth = F.try_divide(
        "total_payment", F.max("total_payment").over(prior_year_window)
    )
    return join_on(summary, medians, keys, "left").select(
        *keys,
        "provider_count",
        "avg_payment",
        "median_payment",
        "total_payment",
        growth.alias("total_ratio"),
    )


def state_specialty_cost_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of state and specialty on payment, each controlling for the other.

    The fitted payment is the product of the two factors. Only positive payments are included.
    """
    return cost_factors(read_providers(spark, data_dir).filter(F.col(PAYMENT) > 0))
