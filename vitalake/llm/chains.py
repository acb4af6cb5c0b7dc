"""Forward, forward-backward and Viterbi algorithms, vectorised across sequences at each time step."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vitalake.llm.batches import (
    counts_to_offsets,
    counts_to_group_ids,
    indices_within_groups,
)


class PackedSequences:
    """Variable-length sequences packed in time-major order: all first items, then all second items.

    Each time step is sorted by descending sequence length, so the sequences that continue always
    form a prefix. ``items`` maps each packed position to its index in the concatenated sequences,
    and ``sequences`` maps it to its sequence index.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self.sequences = np.argsort(-lengths, kind="stable")[
            indices_within_groups(batch_sizes)
        ]
        self.items = counts_to_offsets(lengths)[self.sequences] + counts_to_group_ids(
            batch_sizes
        )
        self.first = slice(0, np.count_nonzero(lengths))
        self._edges = memoryview(counts_to_offsets(batch_sizes))

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) position slices for each time step after the first."""
        offsets = self._edges
        time_steps = range(1, len(self._edges) - 1)
        for step in reversed(time_steps) if backward else time_steps:
            prev_start = offsets[step - 1]
            start = offsets[step]
            stop = offsets[step + 1]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


class ForwardBackwardResult(NamedTuple):
    """Natural log of the total weight, state posteriors per position, and expected transition counts."""

    log_weight: float
    states: np.ndarray
    transitions: np.ndarray


def forward(
    layout: PackedSequences,
    initial: np.ndarray,
    transition: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Convert emission ``weights`` (positions x states) to forward probabilities in place.

    Each position is normalised to sum to 1 to prevent underflow. Returns the scaling factors,
    whose product over a sequence is its total weight.
    """
    ones = np.ones_like(initial)
    scales = np.empty(len(weights), weights.dtype)

    def update_alpha(curr: slice, prior: np.ndarray) -> None:
        alpha = weights[curr]
        alpha *= prior
        alpha /= np.dot(alpha, ones, out=scales[curr])[:, None]

    update_alpha(layout.first, initial)
    for prev, curr in layout.steps():
        update_alpha(curr, weights[prev].dot(transition))
    return scales


def forward_backward(
    layout: PackedSequences,
    initial: np.ndarray,
    transition: np.ndarray,
    weights: np.ndarray,
) -> ForwardBackwardResult:
    """Run the forward-backward algorithm on emission ``weights`` (positions x states)."""
    alpha = weights.copy()
    scales = forward(layout, initial, transition, alpha)
    scaled = weights / scales[:, None]
    beta = np.ones_like(alpha)
    transition_sums = np.zeros(transition.shape)
    for prev, curr in layout.steps(backward=True):
        weighted_beta = scaled[curr] * beta[curr]
        np.dot(weighted_beta, transition.T, out=beta[prev])
        transition_sums += alpha[prev].T.dot(weighted_beta)
    alpha *= beta
    return ForwardBackwardResult(
        float(np.log(scales).sum(dtype=np.float64)), alpha, transition_sums * transition
    )


def viterbi(
    layout: PackedSequences,
    initial: np.ndarray,
    transition: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return each position's state on its sequence's best path, given additive scores (positions x states)."""
    # Transpose so numpy's inner loops run over the long sequence axis rather than the short state axis.
    best_scores = scores.T.copy()
    best_scores[:, layout.first] += initial[:, None]
    for prev, curr in layout.steps():
        best_scores[:, curr] += (
            best_scores[:, None, prev] + transition[:, :, None]
        ).max(axis=0)
    path = best_scores.argmax(axis=0)
    for prev, curr in layout.steps(backward=True):
        path[prev] = (
            best_scores[:, prev] + transition.take(path[curr], axis=1)
        ).argmax(axis=0)
    return path
