"""Payment summaries per group, and the rankings derived from them.

Rankings sort by measure descending and break ties by key ascending, with nulls last in both, so
that results do not depend on how the rows are partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.operators.joins import Lookup
from costward.schema import NAME, NPI, OUTLIER, PAYMENT, SPECIALTY, STATE, YEAR

TOP_COUNT = 10
_BUCKETS_PER_RANK = 4


def cost_measures(count_name: str = "provider_count") -> list[Column]:
    """Return aggregates for the row count and exact average and total payment, rounded to cents."""
    return [
        F.count("*").alias(count_name),
        MoneySum.of(PAYMENT).rounded_mean().alias("avg_payment"),
        total_payment(),
    ]


def total_payment() -> Column:
    """Return an aggregate for the exact total payment, rounded to cents."""
    return MoneySum.of(PAYMENT).rounded_total().alias("total_payment")


def outlier_count(name: str = "outlier_count") -> Column:
    """Return an aggregate that counts the rows flagged as high-cost."""
    return F.count_if(OUTLIER).alias(name)


def cost_cube(providers: DataFrame) -> DataFrame:
    """Compute the cost measures for all eight grouping sets of year, state and specialty.

    ``by_year``, ``by_state`` and ``by_specialty`` distinguish subtotals from groups with null keys.
    The input is pre-aggregated at the finest grain, so the cube does not expand it eightfold.
    """
    dimensions = {"by_year": YEAR, "by_state": STATE, "by_specialty": SPECIALTY}
    preaggregated = providers.groupBy(*dimensions.values()).agg(
        F.count("*").alias("rows"),
        MoneySum.of(PAYMENT).subtotal().alias("paid"),
        outlier_count(),
    )
    payment_sum = MoneySum.of_subtotals("paid")
    measures = {
        "provider_count": F.sum("rows"),
        "avg_payment": payment_sum.rounded_mean(),
        "total_payment": payment_sum.rounded_total(),
        "outlier_count": F.sum("outlier_count"),
    }
    cube = preaggregated.cube(*dimensions.values()).agg(
        *((F.grouping(key) == 0).alias(flag) for flag, key in dimensions.items()),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select(*dimensions, *dimensions.values(), *measures)


def with_position(
    df: DataFrame, measure: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position``. Each group is sorted in one task, so groups must be small."""
    rank_window = Window.partitionBy(*by).orderBy(*_ranking_sort_order(measure, key))
    return df.withColumn("position", F.row_number().over(rank_window))


def top(df: DataFrame, measure: str, key: str, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top ``limit`` rows by ``measure``, in descending order."""
    return df.orderBy(*_ranking_sort_order(measure, key)).limit(limit)


def top_per_group(
    df: DataFrame, by: Sequence[str], measure: str, key: str, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``limit`` rows by ``measure`` in each group, with their ``position``.

    Groups can be any size: Spark applies the group limit in each partition before the shuffle.
    """
    return with_position(df, measure, key, by).filter(F.col("position") <= limit)


def top_providers(
    providers: DataFrame, by: Sequence[str], limit: int = TOP_COUNT
) -> DataFrame:
    """Return each group's highest-paid distinct providers, with their maximum payment in the group.

    Grouping by provider would shuffle the whole table. Instead, providers are hashed into buckets
    by id. The maximum payments of the top ``limit`` buckets belong to distinct providers, so the
    smallest is a lower bound for the result. Only the few rows that reach it are grouped.
    """
    paid_providers = providers.dropna(subset=[NPI, PAYMENT])
    bucket = F.pmod(F.xxhash64(NPI), F.lit(_BUCKETS_PER_RANK * limit)).alias("pool")
    bucket_maxima = paid_providers.groupBy(*by, bucket).agg(F.max(PAYMENT).alias("bar"))
    thresholds = with_position(bucket_maxima, "bar", "pool", by).filter(
        F.col("position") == limit
    )
    # The minimum struct has the highest payment, with ties broken by the smallest non-null name.
    top_record = F.min(F.struct(-F.col(PAYMENT), F.col(NAME).isNull(), NAME, PAYMENT))
    candidates = (
        Lookup(thresholds.select(*by, "bar"), by)
        .attach_to(paid_providers, "left")
        .filter(F.col("bar").isNull() | (F.col(PAYMENT) >= F.col("bar")))
        .groupBy(*by, NPI)
        .agg(top_record[NAME].alias(NAME), top_record[PAYMENT].alias(PAYMENT))
    )
    return top_per_group(candidates, by, PAYMENT, NPI, limit)


def top_specialties(providers: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the specialties with the highest average payment."""
    summary = providers.groupBy(SPECIALTY).agg(*cost_measures())
    return top(summary, "avg_payment", SPECIALTY, limit)


def top_states(providers: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the states with the highest total payment."""
    summary = providers.groupBy(STATE).agg(*cost_measures("total_provider"))
    return top(summary, "total_payment", STATE, limit)


def top_by_mean(df: DataFrame, key: str, limit: int = TOP_COUNT) -> DataFrame:
    """Return the values of ``key`` with the highest unrounded ``mean_payment``."""
    means = df.groupBy(key).agg(MoneySum.of(PAYMENT).mean().alias("mean_payment"))
    return top(means, "mean_payment", key, limit)


def _ranking_sort_order(measure: str, key: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]
