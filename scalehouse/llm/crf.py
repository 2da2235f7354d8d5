"""A linear-chain conditional random field (CRF) with binary labels.

With two labels, the transition matrix reduces to a single parameter. The score of a label sequence is the sum of the
``emissions`` of tokens labelled 1, plus ``coupling`` for each adjacent pair of such tokens. Sequences are
concatenated, and ``is_start`` marks the first token of each.
"""

from dataclasses import dataclass

import numpy as np

from scalehouse.llm.fitting import minimise

_MAX_SCORE = 40
_RIDGE = 0.1


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Return the marginals of label 1, the expected count of adjacent (1, 1) pairs, and the log partition function."""
    odds = np.exp(emissions)
    transitions = np.where(is_start, 1, np.exp(coupling))
    ones = np.ones(len(odds))
    forward = _scan(odds * transitions, odds, ones)
    backward = _scan((odds * np.roll(transitions, -1))[::-1], odds[::-1], ones)[::-1]
    pair_weights = transitions[1:] * forward[:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    joint = forward * backward
    return (
        joint / (joint + odds),
        pair_marginals.sum(where=~is_start[1:]),
        np.log1p(forward).sum(),
    )


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all values of the recurrence ``r = (a r + b) / (c r + 1)``, starting from ``r = 0``.

    The steps compose associatively, so a prefix scan combines them pairwise. The cost per token is the same for one
    long sequence as for many short ones.
    """
    if len(a) <= 1:
        return b
    a0 = a[:-1:2]
    b0 = b[:-1:2]
    c0 = c[:-1:2]
    a1 = a[1::2]
    b1 = b[1::2]
    c1 = c[1::2]
    scale = 1 / (c1 * b0 + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[1::2] = _scan(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (c[2::2] * values[1:-1:2] + 1)
    return values


@dataclass(frozen=True)
class Crf:
    """A CRF with weights indexed by feature id. Each word has a row of feature ids, where -1 means no feature."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, word_ids: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability of label 1. ``word_ids`` maps tokens to rows of ``features``."""
        return forward_backward(
            self._emissions(features)[word_ids], is_start, self.coupling
        )[0]

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            np.append(self.weights, 0)[features].sum(axis=1) + self.bias,
            -_MAX_SCORE,
            _MAX_SCORE,
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        n_features: int,
        word_ids: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
    ) -> "Crf":
        """Maximise the conditional likelihood of the tokens' ``labels``, with a Gaussian prior on the weights."""
        used_ids, word_ids = np.unique(word_ids, return_inverse=True)
        features, observed_pairs = features[used_ids], np.count_nonzero(
            labels[:-1] & labels[1:] & ~is_start[1:]
        )

        def build_model(params: np.ndarray) -> Crf:
            return cls(
                params[:-2],
                float(params[-2]),
                float(np.clip(params[-1], -_MAX_SCORE, _MAX_SCORE)),
            )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            emissions = model._emissions(features)[word_ids]
            marginals, expected_pairs, log_partition = forward_backward(
                emissions, is_start, model.coupling
            )
            residuals = np.bincount(word_ids, marginals - labels, len(features))
            grad_weights = np.bincount(
                features.ravel() + 1,
                np.repeat(residuals, features.shape[1]),
                n_features + 1,
            )[1:]
            grad_penalty = _RIDGE * (params - prior)
            value = (
                log_partition
                - emissions[labels].sum()
                - model.coupling * observed_pairs
                + grad_penalty @ (params - prior) / 2
            )
            return (
                value,
                np.append(
                    grad_weights, [residuals.sum(), expected_pairs - observed_pairs]
                )
                + grad_penalty,
            )

        base_odds = (np.count_nonzero(labels) + 1) / (np.count_nonzero(~labels) + 100)
        prior = np.append(np.zeros(n_features), [np.log(base_odds), 0])
        return build_model(minimise(loss, prior, steps=60))
