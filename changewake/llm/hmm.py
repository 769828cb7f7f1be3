"""The scaled forward and backward recursions of a hidden Markov model (Rabiner, 1989).

Each task vectorizes them across a batch of sequences, one time step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from changewake.llm.arrays import lengths_to_offsets, count_active_per_step


class Hmm(NamedTuple):
    """``initial[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def over(cls, matrix: np.ndarray) -> Hmm:
        """Build an HMM from views of a matrix with one column per state, stacked in field order."""
        num_states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : 1 + num_states], matrix[1 + num_states :])


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence concatenated in ``symbols``."""
    order = np.argsort(-lengths, kind="stable")
    totals = np.zeros(len(lengths))
    for _, _, scale in _forward(model, symbols, lengths, order):
        totals[: len(scale)] += np.log10(scale)
    return totals[np.argsort(order)]


def add_expected_counts(
    counts: Hmm, model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> None:
    """Add the expected initial-state, transition and emission counts to ``counts`` in place."""
    steps = list(_forward(model, symbols, lengths, np.argsort(-lengths, kind="stable")))
    observations, posteriors = [], []
    next_weighted_beta = np.zeros((0, len(model.initial)))
    for observed, alpha, scale in reversed(steps):
        beta = np.ones_like(alpha)
        beta[: len(next_weighted_beta)] = next_weighted_beta @ model.transitions.T
        counts.transitions[:] += (
            alpha[: len(next_weighted_beta)].T @ next_weighted_beta * model.transitions
        )
        next_weighted_beta = (
            model.emissions.take(observed, axis=0) * beta / scale[:, None]
        )
        alpha *= beta
        observations.append(observed)
        posteriors.append(alpha.T)
    counts.initial[:] += posteriors[-1].sum(1)
    observed = np.concatenate(observations, dtype=np.intp)
    state_posteriors = np.empty((len(model.initial), len(observed)))
    for state, weights in enumerate(
        np.concatenate(posteriors, axis=1, out=state_posteriors)
    ):
        counts.emissions[:, state] += np.bincount(
            observed, weights, len(model.emissions)
        )


def _forward(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray, order: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the symbols, scaled alphas and scaling factors of the active sequences at each step."""
    starts = lengths_to_offsets(lengths)[order]
    ones = np.ones(len(model.initial))
    state_prior = model.initial[None, :]
    for step, num_active in enumerate(count_active_per_step(lengths)):
        observed = symbols.take(starts[:num_active] + step)
        alpha = model.emissions.take(observed, axis=0)
        alpha *= state_prior[:num_active]
        scale = alpha @ ones
        alpha /= scale[:, None]
        state_prior = alpha @ model.transitions
        yield observed, alpha, scale
