"""Impute suppressed chronic-condition percentages as a better alternative to zero-filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.numbers import clamp, null_if_out_of_range
from costward.models.peer_regression import PeerRegression, practice_profile
from costward.schema import CONDITIONS, NPI, PERCENTAGES, YEAR
from costward.sources.dataset import read_providers

ESTIMATES = [f"{name}_estimate" for name in CONDITIONS]


def estimate_percentages(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add an estimate of each core percentage, clamped to [0, 100], to ``scoring_df``.

    Each percentage is predicted from the specialty, practice profile and other conditions, never
    from itself. Its model is fitted on the ``training_df`` rows where it is between 0 and 100.
    The estimate is null if there are no such rows.
    """
    model = PeerRegression.fit(training_df, practice_profile(), list(CONDITIONS))
    clamped_estimates = {
        estimate: clamp(F.col(estimate), 0.0, 100.0) for estimate in ESTIMATES
    }
    return model.predict(scoring_df).withColumns(clamped_estimates)


def chronic_pct_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's observed core percentages and estimates fitted on all observed rows."""
    providers = read_providers(spark, data_dir)
    observed_cols = [
        null_if_out_of_range(name, 0, 100).alias(name) for name in PERCENTAGES
    ]
    estimated = estimate_percentages(providers, providers)
    return estimated.select(NPI, YEAR, *observed_cols, *ESTIMATES)
