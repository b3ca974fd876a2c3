"""Payment distribution across providers: histograms, ranks and concentration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.numbers import clamp
from costward.operators.ranks import with_rank_counts
from costward.operators.summaries import total_payment
from costward.schema import NPI, PAYMENT, SPECIALTY, YEAR
from costward.sources.dataset import read_providers

BAND_LOWER_BOUNDS = (0, 1_000, 10_000, 100_000, 1_000_000, 10_000_000)
BANDS = ["missing", "negative", *map(str, BAND_LOWER_BOUNDS)]


def payment_band(payment: Column) -> Column:
    """Return a payment's order-of-magnitude band, labelled by its lower bound."""
    band = F.when(payment.isNull(), "missing")
    for lower_bound in reversed(BAND_LOWER_BOUNDS):
        band = band.when(payment >= lower_bound, str(lower_bound))
    return band.otherwise("negative")


def payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provider counts and payments by year and band, including empty bands."""
    band_entry = F.struct("band", F.struct("provider_count", "total_payment"))
    yearly_bands = (
        read_providers(spark, data_dir)
        .groupBy(YEAR, payment_band(F.col(PAYMENT)).alias("band"))
        .agg(F.count("*").alias("provider_count"), total_payment())
        .groupBy(YEAR)
        .agg(
            F.sum("provider_count").alias("year_count"),
            F.map_from_entries(F.collect_list(band_entry)).alias("filled_bands"),
        )
    )
    band_totals = F.try_element_at("filled_bands", "band")
    count = F.coalesce(band_totals["provider_count"], F.lit(0))
    return yearly_bands.withColumn("band", F.explode(F.lit(BANDS))).select(
        YEAR,
        "band",
        count.alias("provider_count"),
        (count / F.col("year_count")).alias("provider_share"),
        band_totals["total_payment"].alias("total_payment"),
    )


def payment_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's exact national payment rank and national and specialty percentiles.

    Rows are ranked within their year. Rank 1 is the highest payment, and ties share a rank. A
    percentile is the fraction of rows with an equal or lower payment. Rows with a null payment are
    kept but not ranked.
    """
    providers = read_providers(spark, data_dir).select(NPI, YEAR, SPECIALTY, PAYMENT)
    rankings = {"national": [YEAR], "specialty": [YEAR, SPECIALTY]}
    return with_rank_counts(providers, PAYMENT, rankings).select(
        *providers.columns,
        (F.col("national_count") - F.col("national_at_most") + 1).alias(
            "national_rank"
        ),
        *(
            (F.col(f"{name}_at_most") / F.col(f"{name}_count")).alias(
                f"{name}_percentile"
            )
            for name in rankings
        ),
    )


def payment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's Gini coefficient and the payment share of its top 1% and 10% providers.

    Only positive payments are included, and the size of each top group is rounded up.
    """
    payments_df = (
        read_providers(spark, data_dir).filter(F.col(PAYMENT) > 0).select(YEAR, PAYMENT)
    )
    payment = F.col(PAYMENT)
    count = F.col("year_count")
    below = F.col("year_below")
    at_most = F.col("year_at_most")

    def compute_top_share(divisor: int) -> Column:
        # Payments tied at the cutoff split the top group's remaining slots equally.
        remaining_slots = F.ceil(count / divisor) - (count - at_most)
        return F.sum(
            payment * clamp(remaining_slots / (at_most - below), 0.0, 1.0)
        ) / F.sum(payment)

    # The Gini weight 2i - n - 1 of the i-th smallest payment, averaged over tied values.
    gini_weight = below + at_most - count
    return (
        with_rank_counts(payments_df, PAYMENT, {"year": [YEAR]})
        .groupBy(YEAR)
        .agg(
            F.count("*").alias("provider_count"),
            total_payment(),
            compute_top_share(100).alias("top1_share"),
            compute_top_share(10).alias("top10_share"),
            (F.sum(gini_weight * payment) / (F.count("*") * F.sum(payment))).alias(
                "gini"
            ),
        )
    )
