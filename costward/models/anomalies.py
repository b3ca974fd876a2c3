"""Rank providers for audit by how anomalous their billing is within their specialty.

Each row has a set of signals, such as markup and services per patient. Signals are converted to
z-scores using the specialty's mean and standard deviation, both computed without outliers to avoid
masking anomalies. The score is the Mahalanobis distance of the z-scores, so a rare combination,
like intensive treatment of healthy patients, scores high even if no single signal is extreme.
A high score warrants review but is not evidence of fraud.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.functions.numbers import null_if_out_of_range
from costward.models.matrices import map_rows, sum_batches
from costward.models.peer_norms import PeerNorms
from costward.operators.ranks import with_rank_counts
from costward.schema import (
    AGE,
    ALLOWED,
    BENEFICIARIES,
    CHARGED,
    CONDITIONS,
    NPI,
    PAYMENT,
    RISK_SCORE,
    SERVICES,
    SPECIALTY,
    YEAR,
)
from costward.sources.dataset import read_providers
from costward.workspace import materialize_as_table

# Prior weight, in rows, used to shrink specialty statistics toward the national ones.
_PRIOR_ROWS = 5
# Floor on the standard deviation, so that near-constant signals can still be standardised.
_MIN_SPREAD = 0.01
# Values beyond this many standard deviations are treated as outliers when fitting the baseline.
_MAX_TYPICAL_DEVIATION = 3.0
# Added to the covariance diagonal to keep distances finite when signals are collinear.
_RIDGE = 0.05


def billing_signals() -> dict[str, Column]:
    """Return signal expressions by name. Undefined signals are null and get a z-score of 0."""

    def log_ratio(numerator: str, denominator: str) -> Column:
        return F.log(numerator) - F.log(denominator)

    return {
        "markup": log_ratio(CHARGED, ALLOWED),
        "paid_share": log_ratio(PAYMENT, ALLOWED),
        "allowed_per_service": log_ratio(ALLOWED, SERVICES),
        "services_per_beneficiary": log_ratio(SERVICES, BENEFICIARIES),
        "beneficiaries": F.log(BENEFICIARIES),
        "risk_score": F.log(RISK_SCORE),
        "age": null_if_out_of_range(AGE, 0, 120),
        **{
            name: null_if_out_of_range(column, 0, 100)
            for name, column in CONDITIONS.items()
        },
    }


def score_anomalies(providers: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with each row's ``anomaly_score`` and top contributing signal.

    ``main_signal`` is the signal with the largest absolute z-score, ``main_deviation`` is its
    signed z-score, and ``signals_used`` is the number of non-null signals.
    """
    signals = billing_signals()
    vector = F.array(*signals.values())
    num_signals = len(signals)
    initial_norms = PeerNorms.fit(providers, vector, num_signals, _PRIOR_ROWS)
    norms = PeerNorms.fit(
        initial_norms.attach_to(providers),
        vector,
        num_signals,
        _PRIOR_ROWS,
        _is_typical,
    )
    signals_df = norms.attach_to(providers).withColumn("signals", vector)
    whitening = _fit_whitening_matrix(signals_df, num_signals)

    def score_batch(
        values: np.ndarray, means: np.ndarray, stddevs: np.ndarray
    ) -> np.ndarray:
        z_scores = _standardize(values, means, stddevs)
        distance = np.linalg.norm(np.einsum("ij,kj->ik", z_scores, whitening), axis=1)
        main_index = np.abs(z_scores).argmax(axis=1)
        main_deviation = z_scores[np.arange(len(values)), main_index]
        return np.column_stack(
            [distance, main_index, main_deviation, (~np.isnan(values)).sum(axis=1)]
        )

    distance, main_index, main_deviation, signals_used = (
        F.col("assessment")[index] for index in range(4)
    )
    main_signal = F.get(F.lit(list(signals)), main_index.cast("int"))
    return signals_df.withColumn(
        "assessment", map_rows(score_batch, "signals", "means", "spreads")
    ).select(
        *keep,
        distance.alias("anomaly_score"),
        F.when(main_deviation != 0, main_signal).alias("main_signal"),
        main_deviation.alias("main_deviation"),
        signals_used.cast("int").alias("signals_used"),
    )


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's anomaly score and audit rank within its year, overall and by specialty."""
    scored = score_anomalies(
        read_providers(spark, data_dir), [NPI, YEAR, SPECIALTY, PAYMENT]
    )
    rank_partitions = {"audit": [YEAR], "specialty": [YEAR, SPECIALTY]}
    rank_cols = [
        (F.col(f"{name}_count") - F.col(f"{name}_at_most") + 1).alias(f"{name}_rank")
        for name in rank_partitions
    ]
    ranked = with_rank_counts(
        materialize_as_table(scored), "anomaly_score", rank_partitions
    )
    return ranked.select(*scored.columns, *rank_cols)


def _is_typical(signal: Column, index: Column) -> Column:
    stddev = F.greatest(F.get("spreads", index), F.lit(_MIN_SPREAD))
    return F.abs(signal - F.get("means", index)) <= _MAX_TYPICAL_DEVIATION * stddev


def _standardize(
    values: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    return np.nan_to_num((values - means) / np.maximum(stddevs, _MIN_SPREAD))


def _fit_whitening_matrix(df: DataFrame, num_signals: int) -> np.ndarray:
    """Fit a matrix that decorrelates typical rows' z-scores and scales them to unit variance."""

    def compute_gram_matrix(
        values: np.ndarray, means: np.ndarray, stddevs: np.ndarray
    ) -> np.ndarray:
        clipped = _standardize(values, means, stddevs).clip(
            -_MAX_TYPICAL_DEVIATION, _MAX_TYPICAL_DEVIATION
        )
        augmented = np.column_stack([clipped, np.ones(len(values))])
        return augmented.T @ augmented

    inputs = df.select("signals", "means", "spreads")
    gram = sum_batches(inputs, compute_gram_matrix, (num_signals + 1, num_signals + 1))
    covariance = gram[:-1, :-1] / max(gram[-1, -1], 1.0) + _RIDGE * np.eye(num_signals)
    return np.linalg.inv(np.linalg.cholesky(covariance))
