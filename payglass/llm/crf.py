"""Exact forward-backward inference for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated: ``scores[label, position]`` holds their emission scores, and ``is_start`` marks the first
position of each. ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
"""

from __future__ import annotations

from math import isqrt

import numpy as np


class Posterior:
    """The posterior distribution over labels, conditioned on each whole sequence."""

    def __init__(
        self, scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
    ):
        self._begins = is_start
        self._moves = np.exp(transitions - transitions.max())
        self._potentials = np.exp(scores - scores.max(axis=0))
        self._forward = self._potentials * _compute_forward_messages(
            self._potentials, is_start, self._moves
        )
        self._backward = _compute_forward_messages(
            self._potentials[:, ::-1], np.roll(is_start, -1)[::-1], self._moves.T
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self._begins)
        alpha = self._forward[:, positions - 1]
        beta = (self._potentials * self._backward)[:, positions]
        return self._moves * (
            (alpha / (alpha * (self._moves @ beta)).sum(axis=0)) @ beta.T
        )


def _compute_forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Return the unnormalised forward message into each position.

    The ``n`` positions are split into about sqrt(n) chunks that are processed in lockstep, so even one very long
    sequence takes only O(sqrt(n)) array operations per pass. Each chunk starts from a uniform belief and is then rerun
    from the previous chunk's final belief until convergence. The chain mixes quickly, so two passes usually suffice.
    """
    n_labels, n = potentials.shape
    chunk_size = isqrt(n) + 1
    padding = -n % chunk_size
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    steps = np.ascontiguousarray(
        padded.reshape(n_labels, -1, chunk_size).transpose(2, 0, 1)
    )
    resets_by_step = [
        np.flatnonzero(step)
        for step in np.pad(is_start, (0, padding)).reshape(-1, chunk_size).T
    ]
    n_chunks = steps.shape[2]

    messages = np.empty_like(steps)
    initial_beliefs = np.full((n_labels, n_chunks), 1 / n_labels)
    for _ in range(n_chunks):
        beliefs = initial_beliefs
        for i, (step, reset_chunks) in enumerate(zip(steps, resets_by_step)):
            messages[i] = transition_potentials.T @ beliefs
            messages[i][:, reset_chunks] = 1
            beliefs = messages[i] * step
            beliefs /= beliefs.sum(axis=0)
        if np.allclose(initial_beliefs[:, 1:], beliefs[:, :-1], rtol=1e-12, atol=0):
            break
        initial_beliefs[:, 1:] = beliefs[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n]
