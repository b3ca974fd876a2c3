"""Estimate a provider's expected payment from its specialty, volume and patient mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.numbers import clamp
from costward.models.peer_regression import PeerRegression, practice_profile
from costward.operators.history import latest_year
from costward.schema import NPI, PAYMENT, SPECIALTY, YEAR
from costward.sources.dataset import read_providers

# Clamping the log payment to this bound keeps its exponential a positive, finite double.
_MAX_LOG_PAYMENT = 700.0


def score_payments(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit on ``training_df`` and add ``expected_payment`` and ``payment_ratio`` to ``scoring_df``.

    The model is linear in log payment, so training payments must be positive. Dollar amounts are
    excluded from the predictors, so a ratio far above 1 is not explained away by the provider's
    own charges.
    """
    variables = {**practice_profile(), "log_payment": F.log(PAYMENT)}
    expected = F.exp(
        clamp(F.col("log_payment_estimate"), -_MAX_LOG_PAYMENT, _MAX_LOG_PAYMENT)
    )
    return (
        PeerRegression.fit(training_df, variables, ["log_payment"])
        .predict(scoring_df)
        .select(*scoring_df.columns, expected.alias("expected_payment"))
        .withColumn("payment_ratio", F.col(PAYMENT) / F.col("expected_payment"))
    )


def expected_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year's payments with predictions from a model fitted on earlier years."""
    providers = read_providers(spark, data_dir)
    paid_df = providers.filter(F.col(PAYMENT) > 0)
    year = latest_year(providers)
    scored = score_payments(
        paid_df.filter(F.col(YEAR) < year), paid_df.filter(F.col(YEAR) == year)
    )
    return scored.select(NPI, SPECIALTY, PAYMENT, "expected_payment", "payment_ratio")
