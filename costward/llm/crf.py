"""A linear-chain conditional random field (Lafferty et al., 2001) with binary tags.

The log-potential of a tag sequence is the sum of the scores of tokens tagged 1, plus ``coupling``
for each adjacent pair tagged 1. This is fully general for sequences padded with tag 0 at both ends,
since the other three transition weights only shift the bias. Sequences are concatenated into a
single array.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from costward.llm.learning import minimize

_LANE_LENGTH = 128
_MAX_LOG_POTENTIAL = 60


class Posterior(NamedTuple):
    """Per-token marginals P(tag = 1) and P(tag = 1, previous tag = 1), along with log Z."""

    tagged: np.ndarray
    continued: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``weights`` has one entry per feature, plus a final 0 for unknown id -1."""

    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each row of feature ids."""
        return self.weights[features].sum(axis=1) + self.bias


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, coupling: float
) -> Posterior:
    """Compute exact marginals. ``is_first`` marks the start of each sequence."""
    odds, transition = (
        np.exp(np.minimum(value, _MAX_LOG_POTENTIAL)) for value in (scores, coupling)
    )
    is_last = np.roll(is_first, -1)
    forward_messages = _compute_messages(odds, is_first, transition)
    backward_messages = _compute_messages(odds[::-1], is_last[::-1], transition)[::-1]
    forward = odds * forward_messages
    backward = odds * backward_messages
    prev_forward = np.where(is_first, 0, np.roll(forward, 1))
    marginal_odds = forward * backward_messages
    pair_weights = transition * prev_forward * backward
    pair_marginals = pair_weights / (1 + prev_forward + backward + pair_weights)
    return Posterior(
        marginal_odds / (1 + marginal_odds), pair_marginals, np.log1p(forward).sum()
    )


def fit_chain_model(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    penalty: float,
) -> ChainModel:
    """Maximize the L2-regularized likelihood of ``tags``. ``tokens`` indexes ``features`` rows."""
    n_features = features.max(initial=-1) + 1
    n_positive_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)

    def build_model(parameters: np.ndarray) -> ChainModel:
        return ChainModel(np.append(parameters[:-2], 0), *parameters[-2:])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(parameters)
        scores = np.minimum(model.scores(features), _MAX_LOG_POTENTIAL)[tokens]
        coupling = min(model.coupling, _MAX_LOG_POTENTIAL)
        posterior = forward_backward(scores, is_first, coupling)
        residuals = np.bincount(tokens, posterior.tagged - tags, len(features))
        feature_residuals = residuals.repeat(features.shape[1])
        weight_grad = np.bincount(
            features.ravel() + 1, feature_residuals, n_features + 1
        )[1:]
        gradient = np.append(
            weight_grad, [residuals.sum(), posterior.continued.sum() - n_positive_pairs]
        )
        return (
            posterior.log_partition - scores[tags].sum() - coupling * n_positive_pairs,
            gradient,
        )

    return build_model(minimize(loss, n_features + 2, penalty))


def _compute_messages(
    odds: np.ndarray, is_first: np.ndarray, transition: float
) -> np.ndarray:
    """Compute the factor by which preceding tokens scale each token's odds of tag 1.

    The recurrence is vectorized across fixed-length lanes. Each lane starts from the previous
    lane's latest output message until these boundary messages converge, usually in two passes.
    """
    padding = -len(odds) % _LANE_LENGTH
    lane_odds, lane_gains = (
        np.pad(values, (0, padding)).reshape(-1, _LANE_LENGTH).T.copy()
        for values in (odds, np.where(np.roll(is_first, -1), 0, transition - 1))
    )
    messages = np.ones((_LANE_LENGTH + 1, lane_odds.shape[1]))
    while True:
        for i in range(_LANE_LENGTH):
            forward = lane_odds[i] * messages[i]
            messages[i + 1] = 1 + lane_gains[i] * (forward / (1 + forward))
        if np.array_equal(messages[0, 1:], messages[-1, :-1], equal_nan=True):
            return messages[:-1].T.ravel()[: len(odds)]
        messages[0, 1:] = messages[-1, :-1]
