"""A generative model that estimates label probabilities from noisy, correlated labelling functions.

The true label is latent. Given the label, each labelling function (LF) fires at a rate that may
also depend on one other LF, so redundant votes are not double-counted. Expectation maximization
alternates between estimating the labels and estimating the rates and dependencies, which form a
Chow-Liu forest.
"""

from dataclasses import dataclass

import numpy as np

# Assumed probability that a vote is correct, used to initialize EM.
_INITIAL_PROBABILITY = 0.7
_PSEUDO_COUNT = 0.5
_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters and labelling function (LF) statistics.

    ``rates`` is indexed by ``[label, LF, parent vote]``; a root LF has parent -1 and parent vote 0.
    ``precisions`` and ``recalls`` are per-LF estimates, and ``correlations`` measures how much LFs
    agree beyond what the label explains.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    recalls: np.ndarray
    correlations: np.ndarray

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and row of votes, as ``[label, row]``."""
        parent_votes = (votes[:, self.parents] * (self.parents >= 0)).astype(int)
        rates = self.rates[:, np.arange(votes.shape[1]), parent_votes]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        negative, positive = self.log_chances(votes)
        return sigmoid(positive - negative)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _max_spanning_forest(gains: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree pruned to its top ``max_edges`` edges."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_gains, -np.inf).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (gains[node] > best_gains)
        parents[is_better], best_gains[is_better] = node, gains[node, is_better]
    parents[np.argsort(-best_gains, kind="stable")[max_edges:]] = -1
    return parents


def _m_step(votes: np.ndarray, weights: np.ndarray, max_edges: int) -> LabelModel:
    """Estimate the most likely model from expected document counts ``weights[label, row]``."""
    indicators = (1 - votes, votes)
    totals = weights.sum(axis=1)
    lf_indices = np.arange(votes.shape[1])
    counts = np.array(
        [[[(a.T * w) @ b for b in indicators] for a in indicators] for w in weights]
    )
    joint = (counts + 1e-9) / (totals + 4e-9)[:, None, None, None, None]
    independent = joint.sum(axis=1, keepdims=True) * joint.sum(axis=2, keepdims=True)
    parents = _max_spanning_forest(
        (counts * np.log(joint / independent)).sum(axis=(0, 1, 2)), max_edges
    )

    vote_counts = weights @ votes
    marginal_rates = (vote_counts + _PSEUDO_COUNT) / (
        totals[:, None] + 2 * _PSEUDO_COUNT
    )
    pair_counts = counts[:, :, :, lf_indices, parents].transpose(1, 0, 3, 2)
    rates = (pair_counts[1] + marginal_rates[..., None]) / (pair_counts.sum(axis=0) + 1)
    covariance = np.tensordot(totals, (joint - independent)[:, 1, 1], 1)
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-6))
    return LabelModel(
        prior=(totals[1] + _PSEUDO_COUNT) / (totals.sum() + 2 * _PSEUDO_COUNT),
        parents=parents,
        rates=np.where(parents[:, None] >= 0, rates, marginal_rates[..., None]),
        precisions=(vote_counts[1] + _PSEUDO_COUNT)
        / (vote_counts.sum(axis=0) + 2 * _PSEUDO_COUNT),
        recalls=marginal_rates[1],
        correlations=covariance / np.outer(stddev, stddev),
    )


def fit_label_model(
    votes: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray
) -> LabelModel:
    """Fit a label model to distinct rows of votes, weighted by their document counts.

    ``unlabelled[row]`` counts unlabelled documents. ``labelled[label, row]`` counts those with a
    known label and may be all zeros. Unnecessary dependencies would explain away the agreement that
    identifies the label, so the Bayesian information criterion (BIC) selects among models with
    increasing numbers of them.
    """
    votes = votes.astype(float)

    def run_em(max_edges: int) -> LabelModel:
        posterior = 1 - (1 - _INITIAL_PROBABILITY) ** votes.sum(axis=1)
        for _ in range(_ITERATIONS):
            model = _m_step(
                votes, labelled + unlabelled * [1 - posterior, posterior], max_edges
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.allclose(previous, posterior, atol=1e-5):
                break
        return model

    def score_model(model: LabelModel) -> float:
        log_probs = model.log_chances(votes)
        num_params = 2 * np.count_nonzero(model.parents >= 0)
        log_likelihood = (
            unlabelled @ np.logaddexp(*log_probs) + (labelled * log_probs).sum()
        )
        return log_likelihood - num_params / 2 * np.log1p(
            unlabelled.sum() + labelled.sum()
        )

    return max(
        (run_em((1 << step) - 1) for step in range(votes.shape[1].bit_length() + 1)),
        key=score_model,
    )
