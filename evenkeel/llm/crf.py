"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences.

The tokens of all sequences are concatenated. ``features`` has one row per feature template, holding each token's
feature index, and ``lengths`` splits the tokens into sequences. Tag 0 is the implicit start tag of each sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from evenkeel.llm.batches import lengths_to_offsets, concat_ranges

_EPOCHS = 6
_BATCH_SEQUENCES = 256
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights ``weights[feature, tag]`` and transition scores ``transitions[prev_tag, tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((features.shape[1], len(self.transitions)))
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for each sequence using Viterbi decoding."""
        steps = _token_indices_by_position(lengths)
        best_scores = self.emissions(features)
        for position, tokens in enumerate(steps):
            if position:
                prev_scores = best_scores.take(tokens - 1, axis=0).T
                best_scores[tokens] += (
                    (prev_scores[:, None, :] + self.transitions[:, :, None])
                    .max(axis=0)
                    .T
                )
            else:
                best_scores[tokens] += self.transitions[0]
        tags = np.zeros(len(best_scores), np.int8)
        next_tags = np.zeros(0, int)
        for tokens in reversed(steps):
            scores = best_scores.take(tokens, axis=0)
            scores[: len(next_tags)] += self.transitions.T.take(next_tags, axis=0)
            tags[tokens] = next_tags = scores.argmax(axis=1)
        return tags

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions.

        Each gradient is the observed counts minus the expected counts, computed with the forward-backward algorithm.
        """
        steps = _token_indices_by_position(lengths)
        scores = self.emissions(features)
        exp_transitions = np.exp(self.transitions)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        observed = np.eye(len(exp_transitions))[tags]
        # Forward probabilities and observed one-hot labels for the tag preceding each token.
        prev_forward = np.empty_like(scores)
        prev_observed = np.roll(observed, 1, axis=0)
        forward = np.empty_like(scores)
        backward = np.ones_like(scores)
        for position, tokens in enumerate(steps):
            if position:
                prev_forward[tokens] = forward[tokens - 1]
            else:
                prev_forward[tokens] = prev_observed[tokens] = np.eye(
                    len(exp_transitions)
                )[0]
            forward[tokens] = _normalize_rows(
                prev_forward[tokens] @ exp_transitions * potentials[tokens]
            )
        for tokens in reversed(steps[1:]):
            backward[tokens - 1] = _normalize_rows(
                potentials[tokens] * backward[tokens] @ exp_transitions.T
            )

        weighted_backward = potentials * backward
        weighted_backward /= (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        errors = observed - prev_forward @ exp_transitions * weighted_backward
        tag_grads = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return [
            np.stack(tag_grads, axis=1),
            prev_observed.T @ observed
            - exp_transitions * (prev_forward.T @ weighted_backward),
        ]


def train_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_tags: int,
) -> Crf:
    """Maximize the L2-regularized likelihood of tagged sequences with AdaGrad, using a deterministic batch order."""
    model = Crf(np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags)))
    parameters = [model.weights, model.transitions]
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    starts = lengths_to_offsets(lengths)[:-1]
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(len(lengths)), max(len(lengths) // _BATCH_SEQUENCES, 1)
        ):
            tokens = concat_ranges(starts[batch], lengths[batch])
            grads = model.gradient(
                features.take(tokens, axis=1), lengths[batch], tags[tokens]
            )
            for param, grad, squared_grad_sum in zip(
                parameters, grads, squared_grad_sums
            ):
                grad -= _L2_PENALTY * param
                squared_grad_sum += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return model


def _token_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each sequence position, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    positions = np.arange(lengths.max(initial=0))
    return [
        starts[:n_active] + pos
        for pos, n_active in enumerate(np.searchsorted(-lengths[order], -positions))
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
