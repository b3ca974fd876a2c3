"""Chronic condition prevalence and its correlation with cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.numbers import correlation
from costward.functions.reshape import unpivot_cases
from costward.operators.joins import Lookup
from costward.operators.ranks import ROWS_PER_SORT, with_rank_counts, with_running_total
from costward.schema import BENEFICIARIES, CONDITIONS, PAYMENT, PERCENTAGES, STATE
from costward.sources.dataset import read_providers
from costward.workspace import materialize, create_local_df


def chronic_burden_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's prevalence per state, weighted by beneficiaries.

    Percentages are suppressed for small counts. ``zero_filled_pct`` imputes them as zero, as the
    processed table does, to show how much that understates ``reported_pct``.
    """
    weight = F.col(BENEFICIARIES).cast("double")

    def aggregate_prevalence(percentage: Column) -> dict[str, Column]:
        weighted_sum = F.sum(percentage * weight)
        return {
            "reported_rows": F.count(percentage),
            "missing_rows": F.count_if(percentage.isNull()),
            "reported_pct": weighted_sum
            / F.sum(F.when(percentage.isNotNull(), weight)),
            "zero_filled_pct": F.coalesce(weighted_sum, F.lit(0.0)) / F.sum(weight),
        }

    conditions = {
        name: aggregate_prevalence(F.col(column)) for name, column in CONDITIONS.items()
    }
    providers = read_providers(spark, data_dir).filter(F.col(BENEFICIARIES) > 0)
    return providers.groupBy(STATE).agg(unpivot_cases("condition_name", conditions))


def condition_cost_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's Pearson and Spearman correlation with payment per beneficiary.

    Null percentages are excluded per condition, not imputed. Ties get their mean rank. Costs are
    heavy-tailed, so the Spearman coefficient is the more robust of the two.
    """
    costs = (
        read_providers(spark, data_dir)
        .filter(F.col(PAYMENT).isNotNull() & (F.col(BENEFICIARIES) > 0))
        .select((F.col(PAYMENT) / F.col(BENEFICIARIES)).alias("cost"), *PERCENTAGES)
    )
    pairs = _percentage_ranks(costs).attach_to(_pairs_with_cost_ranks(costs))
    correlations = pairs.groupBy("condition_name").agg(
        F.count("*").alias("pair_count"),
        correlation(F.col("percentage"), F.col("cost")).alias("pearson"),
        correlation(F.col("percentage_rank"), F.col("cost_rank")).alias("spearman"),
    )
    conditions = create_local_df(
        spark, [(name,) for name in CONDITIONS], "condition_name string"
    )
    return conditions.join(correlations, "condition_name", "left").fillna(
        {"pair_count": 0}
    )


def _pairs_with_cost_ranks(df: DataFrame) -> DataFrame:
    """Return one row per non-null percentage, with the cost's mean rank within that condition."""
    not_null_flags = {
        f"has_{name}": F.col(column).isNotNull() for name, column in CONDITIONS.items()
    }
    rankings = {name: [f"has_{name}"] for name in CONDITIONS}
    pairs = {
        name: {
            "percentage": F.col(column),
            "cost_rank": (F.col(f"{name}_below") + 1 + F.col(f"{name}_at_most")) / 2,
        }
        for name, column in CONDITIONS.items()
    }
    ranked = with_rank_counts(df.withColumns(not_null_flags), "cost", rankings)
    return ranked.select("cost", unpivot_cases("condition_name", pairs)).dropna(
        subset="percentage"
    )


def _percentage_ranks(df: DataFrame) -> Lookup:
    """Compute each distinct percentage's mean rank from value counts, since most rows are tied."""
    keys = ["condition_name", "percentage"]
    percentages = {
        name: {"percentage": F.col(column)} for name, column in CONDITIONS.items()
    }
    unpivoted = df.select(unpivot_cases("condition_name", percentages)).dropna()
    counts = materialize(unpivoted.groupBy(*keys).count())
    is_small = counts.count() <= ROWS_PER_SORT
    ranked = with_running_total(
        counts, "percentage", "count", ["condition_name"], is_small
    )
    mean_rank = F.col("running_total") - (F.col("count") - 1) / 2
    return Lookup(ranked.select(*keys, mean_rank.alias("percentage_rank")), keys)
