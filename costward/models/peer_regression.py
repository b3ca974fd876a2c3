"""Linear regression on provider features centred on their specialty means."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.functions.numbers import null_if_out_of_range
from costward.models.matrices import map_rows, sum_batches
from costward.models.peer_norms import PeerNorms
from costward.schema import (
    AGE,
    BENEFICIARIES,
    CONDITIONS,
    COPD,
    ENTITY,
    RISK_SCORE,
    SERVICE_LIMIT,
    SERVICES,
)

# Prior weight, in rows, used to shrink specialty means toward the national ones.
_PRIOR_ROWS = 2


def practice_profile() -> dict[str, Column]:
    """Return predictors for a provider's volume and patient mix. Out-of-range values are null."""
    return {
        "log_beneficiaries": F.log1p(
            null_if_out_of_range(BENEFICIARIES, 1, SERVICE_LIMIT)
        ),
        "log_services": F.log1p(null_if_out_of_range(SERVICES, 0, SERVICE_LIMIT)),
        "age": null_if_out_of_range(AGE, 0, 120),
        "risk": null_if_out_of_range(RISK_SCORE, 0, 20),
        "log_risk": F.log1p(null_if_out_of_range(RISK_SCORE, 0, 20)),
        "organisation": (F.col(ENTITY) == "O").cast("double"),
        "copd": null_if_out_of_range(COPD, 0, 100),
        **{
            name: null_if_out_of_range(column, 0, 100)
            for name, column in CONDITIONS.items()
        },
    }


@dataclass(frozen=True)
class PeerRegression:
    """Within-specialty ridge regressions of each target on all other ``variables``.

    Variables are centred on their specialty means. This gives each specialty its own intercept
    without one-hot encoding, and imputes missing values with the specialty mean.
    """

    values: Column
    norms: PeerNorms
    targets: Mapping[str, int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        variables: Mapping[str, Column],
        targets: Sequence[str],
    ) -> "PeerRegression":
        """Fit each of the ``targets`` on its non-null rows, using two passes in total."""
        vector = F.array(*variables.values())
        num_variables = len(variables)
        target_indexes = {target: list(variables).index(target) for target in targets}
        norms = PeerNorms.fit(training_df, vector, num_variables, _PRIOR_ROWS)

        def compute_gram_matrices(values: np.ndarray, means: np.ndarray) -> np.ndarray:
            design_matrix = _build_design_matrix(values, means)
            observed = (
                design_matrix[~np.isnan(values[:, index])]
                for index in target_indexes.values()
            )
            return np.array([examples.T @ examples for examples in observed])

        inputs = norms.attach_to(training_df).select(vector.alias("own"), "means")
        num_terms = 2 * num_variables + 1
        grams = sum_batches(
            inputs, compute_gram_matrices, (len(targets), num_terms, num_terms)
        )
        weights = [
            _solve_ridge(*args, num_variables)
            for args in zip(grams, target_indexes.values())
        ]
        return cls(vector, norms, target_indexes, np.column_stack(weights))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``<target>_estimate`` for each target; null only if it had no training values."""
        estimates = [
            (F.get("means", index) + F.get("effects", position)).alias(
                f"{target}_estimate"
            )
            for position, (target, index) in enumerate(self.targets.items())
        ]
        weights = self.weights

        def apply_weights(values: np.ndarray, means: np.ndarray) -> np.ndarray:
            # Unlike BLAS, einsum gives bit-identical results for equal rows anywhere in a batch.
            return np.einsum("ij,jk->ik", _build_design_matrix(values, means), weights)

        effects = map_rows(apply_weights, self.values, "means")
        predicted = self.norms.attach_to(df).withColumn("effects", effects)
        return predicted.select(*df.columns, *estimates)


def _build_design_matrix(values: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Stack the centred variables, missing-value indicators and an intercept column, in order."""
    return np.column_stack(
        [np.nan_to_num(values - means), np.isnan(values), np.ones(len(values))]
    )


def _solve_ridge(gram: np.ndarray, target: int, num_variables: int) -> np.ndarray:
    """Solve for the weights with a ridge penalty equivalent to one row. Target terms get zero."""
    predictors = np.setdiff1d(np.arange(len(gram)), [target, num_variables + target])
    predictor_gram = gram[np.ix_(predictors, predictors)]
    row_count = max(gram[-1, -1], 1.0)
    penalty = np.diag(np.diag(predictor_gram) / row_count + 1e-9)
    weights = np.zeros(len(gram))
    weights[predictors] = np.linalg.solve(
        predictor_gram + penalty, gram[predictors, target]
    )
    return weights
