"""A linear-chain conditional random field with two labels: 0 for boilerplate and 1 for content."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LineCrf(NamedTuple):
    """CRF parameters. Each line labelled 1 scores ``weights @ features``, and each transition ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for concatenated sequences of the given lengths. Ties resolve to content."""
        emissions = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels, end = [False] * len(emissions), 0
        for length in filter(None, lengths.tolist()):
            start, end = end, end + length
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        score_1 + trans_10 >= score_0 + trans_00,
                        score_1 + trans_11 >= score_0 + trans_01,
                    )
                )
                score_0, score_1 = (
                    max(score_0 + trans_00, score_1 + trans_10),
                    max(score_0 + trans_01, score_1 + trans_11) + emission,
                )
            labels[end - 1] = score_1 >= score_0
            for line in range(end - 1, start, -1):
                labels[line - 1] = backpointers.pop()[labels[line]]
        return np.array(labels, bool)

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward over equal-length sequences, shaped (sequence, line, feature).

        Returns each line's marginal probability of label 1, and the expected transition counts over all sequences.
        """
        emissions = features @ self.weights
        content_probs = np.exp(-np.logaddexp(0, -emissions))
        emission_probs = np.stack([1 - content_probs, content_probs], axis=-1)
        transition_potentials = np.exp(self.transitions)
        forward = emission_probs.copy()
        backward = np.ones_like(emission_probs)
        for line in range(1, emissions.shape[1]):
            forward[:, line] = _normalize(
                forward[:, line - 1] @ transition_potentials * emission_probs[:, line]
            )
            backward[:, -line - 1] = _normalize(
                (backward[:, -line] * emission_probs[:, -line])
                @ transition_potentials.T
            )
        pairwise_scores = (
            forward[:, :-1, :, None]
            * transition_potentials
            * (emission_probs * backward)[:, 1:, None, :]
        )
        return _normalize(forward * backward)[..., 1], _normalize(
            pairwise_scores, (-2, -1)
        ).sum(axis=(0, 1))


def train_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LineCrf,
    prior_strength: float = 2.0,
    num_iterations: int = 150,
) -> LineCrf:
    """Maximise the conditional likelihood of ``labels``, shaped (sequence, line), using Rprop.

    An L2 penalty regularises the parameters towards ``prior``, which determines those the data does not constrain.
    """
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    prior_params = np.concatenate([prior.weights, prior.transitions.ravel()])
    params = prior_params.copy()
    step_sizes = np.full(len(prior_params), 0.1)
    prev_direction = np.zeros(len(prior_params))
    model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
    for _ in range(num_iterations):
        marginals, expected_counts = model.expectations(features)
        gradient = np.concatenate(
            [
                np.tensordot(labels - marginals, features, 2),
                observed_counts - expected_counts.ravel(),
            ]
        )
        direction = np.sign(gradient - prior_strength * (params - prior_params))
        sign_agreement = direction * prev_direction
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        prev_direction = np.where(sign_agreement < 0, 0, direction)
        params += prev_direction * step_sizes
    return model


def _normalize(values: np.ndarray, axes: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis=axes, keepdims=True)
