"""Predict a provider's probability of being high-cost next year from two years of payments."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.numbers import clamp
from costward.operators.history import latest_year, payments_in_years, yearly_payments
from costward.schema import HIGH_COST_THRESHOLD, NPI, PAYMENT, YEAR
from costward.sources.dataset import read_providers
from costward.workspace import materialize, create_local_df

# Payments are clamped to within this factor of the threshold. Beyond that the outcome is almost
# certain, and a data entry error would otherwise flatten the logistic curve.
_MAX_RATIO = 8.0
# Features are binned to a grid, which bounds the size of the aggregated training set.
_GRID_STEPS_PER_LOG_UNIT = 50
# Weak prior that providers stay on the same side of the threshold, as (margin, earlier margin,
# label, weight). It determines the fit when there is no history or only one class is observed.
_PRIOR_EXAMPLES = [
    (-1.0, -1.0, 0.0, 0.95),
    (-1.0, -1.0, 1.0, 0.05),
    (1.0, 1.0, 0.0, 0.05),
    (1.0, 1.0, 1.0, 0.95),
]


def fit_outlier_probability(history: DataFrame) -> Column:
    """Fit a logistic regression on all year-over-year transitions in ``history``.

    Returns the probability as an expression over ``previous_payment`` and ``earlier_payment``, a
    provider's payments one and two years before the forecast year. The latter may be null.
    """

    def lagged_payment(years: int) -> Column:
        lag_window = Window.partitionBy(NPI).orderBy(YEAR).rangeBetween(-years, -years)
        return F.max(PAYMENT).over(lag_window)

    features = _features()
    label = (F.col(PAYMENT) > HIGH_COST_THRESHOLD).cast("double").alias("label")
    binned_features = [
        (F.rint(value * _GRID_STEPS_PER_LOG_UNIT) / _GRID_STEPS_PER_LOG_UNIT).alias(
            name
        )
        for name, value in features.items()
    ]
    observed = (
        yearly_payments(history)
        .withColumns(
            {
                "previous_payment": lagged_payment(1),
                "earlier_payment": lagged_payment(2),
            }
        )
        .filter(F.col("previous_payment").isNotNull())
        .groupBy(*binned_features, label)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    prior = create_local_df(
        history.sparkSession, _PRIOR_EXAMPLES, observed.schema.toDDL()
    )
    # Sort the examples so the fitted model does not depend on the input partitioning.
    examples = materialize(
        observed.sortWithinPartitions(*observed.columns).union(prior)
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = LogisticRegression(weightCol="weight", family="binomial", tol=1e-7).fit(
        assembled
    )
    weights = map(float, model.coefficients)
    logit_terms = (value * weight for value, weight in zip(features.values(), weights))
    return 1 / (1 + F.exp(-sum(logit_terms, F.lit(model.intercept))))


def next_year_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year using only earlier years, and include the actual outcome."""
    providers = read_providers(spark, data_dir)
    year = latest_year(providers)
    probability = fit_outlier_probability(providers.filter(F.col(YEAR) < year))
    years = {
        "earlier_payment": year - 2,
        "previous_payment": year - 1,
        "latest_payment": year,
    }
    return (
        payments_in_years(providers, years)
        .filter(F.col("previous_payment").isNotNull())
        .select(
            NPI,
            "previous_payment",
            probability.alias("probability"),
            (F.col("latest_payment") > HIGH_COST_THRESHOLD).alias("was_outlier"),
        )
    )


def _features() -> dict[str, Column]:
    def log_margin(payment: Column) -> Column:
        return F.log(clamp(payment / HIGH_COST_THRESHOLD, 1 / _MAX_RATIO, _MAX_RATIO))

    return {
        "margin": log_margin(F.col("previous_payment")),
        "earlier_margin": log_margin(F.coalesce("earlier_payment", "previous_payment")),
    }
