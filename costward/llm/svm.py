"""Linear support vector machines on sparse vectors, with one-vs-one multiclass voting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from costward.llm.learning import fit_logistic, sigmoid

SparseVector = tuple[np.ndarray, np.ndarray]

COST = 1.0
_TOLERANCE = 0.05


def fit_svm(
    vectors: Sequence[SparseVector], is_positive: np.ndarray, size: int
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The returned weights use Platt scaling (Platt, 1999), so margins can be interpreted as log-odds.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    weights = np.zeros(size)
    duals = np.zeros(len(vectors))
    hessian_diag = [values @ values + 0.5 / COST for _, values in vectors]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for row in rng.permutation(len(vectors)):
            indices, values = vectors[row]
            gradient = (
                signs[row] * (weights[indices] @ values) - 1 + duals[row] * 0.5 / COST
            )
            if delta := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += delta
                weights[indices] += delta * signs[row] * values
                max_violation = max(max_violation, abs(gradient))
    margins = np.array([[weights[indices] @ values] for indices, values in vectors])
    n_positive = np.count_nonzero(is_positive)
    n_negative = np.count_nonzero(~is_positive)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return weights * max(fit_logistic(margins, targets, 1.0, penalty=1e-3)[0], 1e-3)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of ``classes``; ``pairs`` holds the (positive, negative) class indices."""

    classes: list[str]
    pairs: np.ndarray
    weights: np.ndarray

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise probability.

        Ties are broken by the sum of margins, then by class order.
        """
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = np.zeros((len(self.classes),) * 2)
        margins[tuple(self.pairs.T)] = self.weights @ vector
        margins -= margins.T.copy()
        best = np.lexsort([-margins.sum(axis=1), -(margins > 0).sum(axis=1)])[0]
        margins[best, best] = np.inf
        return self.classes[best], float(sigmoid(margins[best].min()))
