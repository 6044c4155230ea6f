"""A two-state linear-chain conditional random field (CRF), vectorized over many chains.

The score of a labelling is the sum of the unary scores of its positive items, plus a pairwise
coupling for each adjacent pair with the same label. With two states, each message is a single
log-odds value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farehouse.llm.statistics import minimize, sigmoid

# Clip log-odds to avoid probability underflow; messages are already saturated at this magnitude.
_MAX_LOG_ODDS = 100


class Chains:
    """Offset-delimited chains, processed as one chain with zero coupling at the boundaries."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        starts = offsets[:-1][lengths > 0]
        self.lasts = offsets[1:][lengths > 0] - 1
        self.followers = np.delete(np.arange(offsets[-1]), starts)

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Return a bias term, each item's features, and the feature deltas to both neighbours."""
        prev_delta = np.zeros_like(features)
        next_delta = np.zeros_like(features)
        prev_delta[self.followers] = (
            features[self.followers - 1] - features[self.followers]
        )
        next_delta[self.followers - 1] = -prev_delta[self.followers]
        return np.hstack(
            [np.ones_like(features[:, :1]), features, prev_delta, next_delta]
        )

    def messages(
        self, unary: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds, both including its own unary score."""
        prev_coupling = np.zeros(len(unary))
        prev_coupling[self.followers] = coupling
        next_coupling = np.roll(prev_coupling, -1)
        return (
            _forward_pass(unary, prev_coupling),
            _forward_pass(unary[::-1], next_coupling[::-1])[::-1],
        )


def _forward_pass(unary: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    emission, transition = (
        np.exp(x.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)) for x in (unary, couplings)
    )
    matrices = np.column_stack(
        [transition, np.ones_like(emission), emission, emission * transition]
    )
    beliefs = _propagate_beliefs(matrices.reshape(-1, 2, 2))
    return unary + _compute_message(
        np.roll(np.log(beliefs[:, 1] / beliefs[:, 0]), 1), couplings
    )


def _propagate_beliefs(matrices: np.ndarray) -> np.ndarray:
    """Return the normalized belief after each 2x2 transfer matrix, starting from a uniform prior.

    Uses a parallel prefix scan that recursively multiplies adjacent pairs. The work is linear, and
    a chain of a million items takes twenty vectorized steps rather than a million small ones.
    """
    beliefs = matrices.sum(axis=2)
    if len(matrices) > 1:
        products = matrices[1::2] @ matrices[:-1:2]
        beliefs[1::2] = _propagate_beliefs(
            products / products.sum(axis=(1, 2), keepdims=True)
        )
        beliefs[2::2] = np.einsum("nij,nj->ni", matrices[2::2], beliefs[1:-1:2])
    return beliefs / beliefs.sum(axis=1, keepdims=True)


def _compute_message(log_odds: np.ndarray, coupling: float) -> np.ndarray:
    return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability of a positive label, given its whole chain."""
        unary = np.einsum("ij,j", features, self.weights)
        forward, backward = chains.messages(unary, self.coupling)
        return sigmoid(forward + backward - unary)


def negative_log_likelihood(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray, chains: Chains
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at `parameters` (the weights followed by the coupling)."""
    unary = np.einsum("ij,j", features, parameters[:-1])
    coupling = parameters[-1]
    forward, backward = chains.messages(unary, coupling)
    left = forward[chains.followers - 1]
    right = backward[chains.followers]
    agreements = (labels[chains.followers - 1] == labels[chains.followers]).sum()
    agreement_probs = sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    log_partition = (
        np.logaddexp(left, coupling).sum()
        + np.logaddexp(forward[chains.lasts], 0).sum()
    )
    residuals = sigmoid(forward + backward - unary) - labels
    return (
        log_partition - unary[labels].sum() - coupling * agreements,
        np.append(
            np.einsum("i,ij", residuals, features), agreement_probs.sum() - agreements
        ),
    )


def fit_chain_model(
    features: np.ndarray, labels: np.ndarray, chains: Chains, penalty: float
) -> ChainModel:
    """Fit the CRF by maximum likelihood with L2 regularization of strength `penalty`."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, labels, chains)
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    parameters = minimize(objective, features.shape[1] + 1)
    return ChainModel(parameters[:-1], float(parameters[-1]))
