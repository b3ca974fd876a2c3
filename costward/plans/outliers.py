"""High-cost provider outliers: counts and sensitivity to the choice of threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.functions.numbers import exceeds
from costward.operators.cleaning import fill_with_zero
from costward.operators.joins import Lookup
from costward.operators.quantiles import exact_quantile, exact_quantiles
from costward.operators.summaries import outlier_count
from costward.operators.trimming import trim_high_outliers
from costward.schema import (
    BENEFICIARIES,
    HIGH_COST_QUANTILE,
    NPI,
    OUTLIER,
    PAYMENT,
    SPECIALTY,
    YEAR,
)
from costward.sources.dataset import read_providers


def outlier_share_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specialty's outlier count, outlier payment share and mean excluding outliers."""
    payment = F.col(PAYMENT)
    is_outlier = F.col(OUTLIER)
    outlier_payment = MoneySum.of(F.when(is_outlier, payment).otherwise(0.0))
    share = F.try_divide(outlier_payment.total(), MoneySum.of(payment).total())
    return (
        read_providers(spark, data_dir)
        .groupBy(SPECIALTY)
        .agg(
            F.count("*").alias("provider_count"),
            outlier_count(),
            outlier_payment.rounded_total().alias("outlier_payment"),
            share.alias("outlier_payment_share"),
            F.avg(F.when(~is_outlier, payment)).alias("mean_without_outliers"),
        )
    )


def cleaning_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare means and outlier flags per specialty between load and exploratory cleaning."""
    providers = read_providers(spark, data_dir)
    filled = F.coalesce(PAYMENT, F.lit(0.0))
    load_flag = F.col(OUTLIER)
    exploratory_flag = exceeds(
        filled, exact_quantile(providers, filled, HIGH_COST_QUANTILE)
    )
    return providers.groupBy(SPECIALTY).agg(
        F.count("*").alias("provider_count"),
        F.avg(PAYMENT).alias("load_mean"),
        F.avg(filled).alias("exploratory_mean"),
        F.count_if(load_flag & exploratory_flag).alias("flagged_both"),
        F.count_if(load_flag & ~exploratory_flag).alias("flagged_load_only"),
        F.count_if(~load_flag & exploratory_flag).alias("flagged_exploratory_only"),
    )


def outlier_cutoff_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed threshold with each year's 99th percentile of zero-filled payments.

    ``fixed_quantile`` is the fraction of rows that the threshold leaves unflagged; as payments rise
    it falls below 0.99.
    """
    filled = fill_with_zero(read_providers(spark, data_dir), [PAYMENT])
    fixed_threshold_counts = filled.groupBy(YEAR).agg(outlier_count("above_fixed"))
    count = F.col("value_count")
    return (
        exact_quantiles(filled, PAYMENT, [HIGH_COST_QUANTILE], by=[YEAR])
        .join(fixed_threshold_counts, YEAR)
        .select(
            YEAR,
            count.alias("provider_count"),
            F.col("quantile_value").alias("p99_payment"),
            F.col("count_above").alias("above_p99"),
            "above_fixed",
            ((count - F.col("above_fixed")) / count).alias("fixed_quantile"),
        )
    )


def specialty_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose payment exceeds the 99th percentile for their specialty and year.

    A single national threshold never flags providers in low-cost specialties.
    """
    providers = read_providers(spark, data_dir)
    peer_keys = [YEAR, SPECIALTY]
    cutoffs = exact_quantiles(
        providers, PAYMENT, [HIGH_COST_QUANTILE], by=peer_keys
    ).select(
        *peer_keys,
        F.col("value_count").alias("peer_count"),
        F.col("quantile_value").alias("peer_p99")
    )
    return (
        Lookup(cutoffs, peer_keys)
        .attach_to(providers)
        .filter(F.col(PAYMENT) > F.col("peer_p99"))
        .select(NPI, *peer_keys, PAYMENT, "peer_count", "peer_p99", OUTLIER)
    )


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specialty's baseline payment per beneficiary after trimming outliers.

    Values more than three sample standard deviations above the mean are removed iteratively until
    none remain. Only rows with a positive payment and beneficiary count are included.
    """
    payment = F.col(PAYMENT)
    beneficiaries = F.col(BENEFICIARIES)
    eligible = read_providers(spark, data_dir).filter(
        (payment > 0) & (beneficiaries > 0)
    )
    trimmed = trim_high_outliers(eligible, payment / beneficiaries, by=[SPECIALTY])
    return trimmed.withColumnsRenamed(
        {"value_count": "provider_count", "steps": "rounds"}
    )
