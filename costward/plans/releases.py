"""Distribution drift and payment growth decomposition between yearly releases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.functions.numbers import log_bucket
from costward.operators.summaries import total_payment
from costward.schema import (
    ALLOWED,
    BENEFICIARIES,
    CHARGED,
    PAYMENT,
    PERCENTAGES,
    SERVICE_LIMIT,
    SERVICES,
    SPECIALTY,
    YEAR,
)
from costward.sources.dataset import read_providers

_MEASURES = (PAYMENT, CHARGED, ALLOWED, BENEFICIARIES, SERVICES, *PERCENTAGES)
# Adjacent histogram buckets (bands) differ by a factor of about 1.3 in value.
_BANDS_PER_LOG_UNIT = 4


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift from the previous year's release.

    ``shifted_share`` is the total variation distance: the share of rows that would have to change
    bucket for the two years to match, with missing values in their own bucket. It detects errors
    that row-level checks miss, such as swapped columns or amounts delivered in cents.
    """
    measures = read_providers(spark, data_dir).select(
        YEAR, *(F.col(name).cast("double") for name in _MEASURES)
    )
    release_window = Window.partitionBy(YEAR, "column_name")
    shares = (
        measures.unpivot(YEAR, list(_MEASURES), "column_name", "value")
        .groupBy(
            YEAR,
            "column_name",
            log_bucket(F.col("value"), _BANDS_PER_LOG_UNIT).alias("band"),
        )
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(release_window))
    )
    # Emit each bucket twice: once for its own year and once as the next year's baseline.
    both_years = shares.withColumn("age", F.explode(F.lit([0, 1])))
    current, previous = (
        F.sum(F.when(F.col("age") == lag, F.col("share"))) for lag in (0, 1)
    )

    def sum_missing_share(share_column: str) -> Column:
        return F.sum(F.when(F.col("band").isNull(), F.col(share_column)).otherwise(0.0))

    return (
        both_years.groupBy(
            (F.col(YEAR) + F.col("age")).alias(YEAR), "column_name", "band"
        )
        .agg(current.alias("now"), previous.alias("before"))
        .fillna({"now": 0.0, "before": 0.0})
        .groupBy(YEAR, "column_name")
        .agg(
            sum_missing_share("now").alias("missing_share"),
            sum_missing_share("before").alias("previous_missing_share"),
            (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("shifted_share"),
            (F.least(F.sum("now"), F.sum("before")) > 0).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def payment_growth_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each specialty's year-over-year change in total payments into dollars per factor.

    Payments are the product of providers, beneficiaries per provider, services per beneficiary and
    payment per service. The logarithmic mean Divisia index (Ang, 2005) attributes the change to
    these four. It needs positive payments and positive, plausible volumes in both years; the change
    in all other payments is ``from_other``, so the five components sum to ``payment_change``.
    """
    is_valid = (F.col(PAYMENT) > 0) & (F.col(BENEFICIARIES) > 0) & (F.col(SERVICES) > 0)
    is_valid &= F.col(SERVICES) < SERVICE_LIMIT
    sums = {
        "providers": F.sum(F.when(is_valid, 1)),
        "beneficiaries": F.sum(F.when(is_valid, F.col(BENEFICIARIES))),
        "services": F.sum(F.when(is_valid, F.col(SERVICES))),
        "paid": MoneySum.of(F.when(is_valid, F.col(PAYMENT))).total(),
    }
    totals = F.struct(
        *(total.alias(name) for name, total in sums.items()), total_payment()
    )
    previous_year_window = (
        Window.partitionBy(SPECIALTY).orderBy(YEAR).rangeBetween(-1, -1)
    )
    provider_log_ratio, beneficiary_log_ratio, service_log_ratio, payment_log_ratio = (
        F.log(F.try_divide(f"now.{name}", f"before.{name}")) for name in sums
    )
    total_change, explained_change = (
        F.round(F.col(f"now.{name}") - F.col(f"before.{name}"), 2)
        for name in ("total_payment", "paid")
    )
    weight = F.coalesce(F.try_divide(explained_change, payment_log_ratio), "now.paid")
    growth = {
        "from_providers": provider_log_ratio,
        "from_caseload": beneficiary_log_ratio - provider_log_ratio,
        "from_intensity": service_log_ratio - beneficiary_log_ratio,
        "from_price": payment_log_ratio - service_log_ratio,
    }
    return (
        read_providers(spark, data_dir)
        .groupBy(SPECIALTY, YEAR)
        .agg(totals.alias("now"))
        .withColumn("before", F.first("now").over(previous_year_window))
        .filter(F.col("before").isNotNull())
        .select(
            SPECIALTY,
            YEAR,
            total_change.alias("payment_change"),
            *(
                F.zeroifnull(weight * log_ratio).alias(name)
                for name, log_ratio in growth.items()
            ),
            F.round(total_change - F.zeroifnull(explained_change), 2).alias(
                "from_other"
            ),
        )
    )
