"""A linear-chain conditional random field (Lafferty et al., 2001) for begin/inside/outside tags.

Sequences are concatenated into flat arrays and processed one position at a time, vectorized across
sequences. Each sequence is implicitly preceded and followed by the OUTSIDE tag.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from reelindex.llm.optimize import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


def _token_indices_by_position(
    starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return, for each position, its flat token index in every sequence that is long enough."""
    starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + position for position, count in enumerate(active_counts)]


def _viterbi(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the highest-scoring tags for the given sequences; all other tokens are OUTSIDE."""
    scores = emissions.copy()
    tags = np.full(len(emissions), OUTSIDE)
    steps = _token_indices_by_position(starts, lengths)
    scores[starts] += transitions[OUTSIDE]
    for idx in steps[1:]:
        scores[idx] += (scores[idx - 1, :, None] + transitions).max(axis=1)
    last_idx = starts + lengths - 1
    tags[last_idx] = (scores[last_idx] + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(steps[1:]):
        tags[idx - 1] = (scores[idx - 1] + transitions[:, tags[idx]].T).argmax(axis=1)
    return tags


def decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags for one long sequence that is mostly OUTSIDE.

    A span of other tags must score at least as high as tagging it OUTSIDE. A token that is in no
    such span, even with the most favourable transitions, is OUTSIDE on the best path. Pruning those
    tokens and running Viterbi on the remaining segments therefore gives the exact best path.
    """
    relative = transitions - transitions[OUTSIDE, OUTSIDE]
    bonus = relative.max(axis=0) + np.maximum(relative[:, OUTSIDE], 0)
    upper_bounds = np.maximum(
        emissions[:, BEGIN] + bonus[BEGIN], emissions[:, INSIDE] + bonus[INSIDE]
    )
    gains = np.r_[0, np.cumsum(upper_bounds - emissions[:, OUTSIDE])]
    max_span_gain = np.maximum.accumulate(gains[:0:-1])[::-1] - np.minimum.accumulate(
        gains[:-1]
    )
    starts, ends = (
        np.flatnonzero(np.diff(np.r_[False, max_span_gain >= 0, False]))
        .reshape(-1, 2)
        .T
    )
    return _viterbi(emissions, transitions, starts, ends - starts)


@dataclass(frozen=True)
class Crf:
    """CRF parameters: ``weights[tag, feature]`` relative to OUTSIDE, ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute ``[token, tag]`` scores from arrays that each hold one feature id per token."""
        begin = inside = np.float32(0)
        for feature in features:
            begin = begin + self.weights[BEGIN].take(feature)
            inside = inside + self.weights[INSIDE].take(feature)
        return np.stack([np.zeros(len(begin)), begin, inside], axis=1)


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, tag marginals and expected transition counts."""
    max_emissions = emissions.max(axis=1)
    exp_transitions = np.exp(transitions)
    steps = _token_indices_by_position(starts, lengths)
    exp_emissions = np.exp(emissions - max_emissions[:, None])
    last_idx = starts + lengths - 1
    forward = np.empty_like(exp_emissions)
    backward = np.empty_like(exp_emissions)
    scales = np.empty(len(exp_emissions))
    for position, idx in enumerate(steps):
        unscaled = exp_emissions[idx] * (
            forward[idx - 1] @ exp_transitions if position else exp_transitions[OUTSIDE]
        )
        scales[idx] = unscaled.sum(axis=1)
        forward[idx] = unscaled / scales[idx, None]
    final_scales = forward[last_idx] @ exp_transitions[:, OUTSIDE]
    backward[last_idx] = exp_transitions[:, OUTSIDE] / final_scales[:, None]
    expected_counts = np.zeros_like(exp_transitions)
    for idx in reversed(steps[1:]):
        weighted_backward = exp_emissions[idx] * backward[idx] / scales[idx, None]
        backward[idx - 1] = weighted_backward @ exp_transitions.T
        expected_counts += exp_transitions * (forward[idx - 1].T @ weighted_backward)
    marginals = forward * backward
    expected_counts[OUTSIDE] += marginals[starts].sum(axis=0)
    expected_counts[:, OUTSIDE] += marginals[last_idx].sum(axis=0)
    return (
        max_emissions.sum() + np.log(scales).sum() + np.log(final_scales).sum(),
        marginals,
        expected_counts,
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    feature_count: int,
    l2_penalty: float = 0.3,
    max_iterations: int = 60,
) -> Crf:
    """Maximize the L2-regularized likelihood of ``tags`` given ``features[template, token]``."""
    lengths = lengths[lengths > 0]
    starts = np.cumsum(lengths) - lengths
    feature_ids, features = np.unique(features, return_inverse=True)
    padded = np.insert(tags, np.r_[starts, len(tags)], OUTSIDE)
    observed_counts = np.bincount(padded[:-1] * 3 + padded[1:], minlength=9).reshape(
        3, 3
    )
    one_hot_tags = np.eye(3)[tags]

    def unpack(params: np.ndarray) -> Crf:
        return Crf(
            np.r_[np.zeros(len(feature_ids)), params[9:]].reshape(3, -1),
            params[:9].reshape(3, 3),
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        emissions = model.emissions(features)
        log_partition, marginals, expected_counts = _forward_backward(
            emissions, model.transitions, starts, lengths
        )
        loss = (
            log_partition
            - (emissions * one_hot_tags).sum()
            - (model.transitions * observed_counts).sum()
        )
        gradient = [(expected_counts - observed_counts).ravel()]
        for error in (marginals - one_hot_tags).T[BEGIN:].copy():
            gradient.append(
                sum(
                    np.bincount(feature, error, len(feature_ids))
                    for feature in features
                )
            )
        return (
            loss + l2_penalty / 2 * params @ params,
            np.concatenate(gradient) + l2_penalty * params,
        )

    fitted = unpack(
        minimize(loss_and_gradient, 9 + 2 * len(feature_ids), max_iterations)
    )
    weights = np.zeros((3, feature_count), np.float32)
    weights[:, feature_ids] = fitted.weights
    return Crf(weights, fitted.transitions)
