"""A hidden Markov model over integer symbols, trained with distributed Baum-Welch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.llm.batches import (
    counts_to_offsets,
    counts_to_group_ids,
    slice_by_size,
    indices_within_groups,
)
from vitalake.llm.chains import PackedSequences, forward_backward, forward
from vitalake.operators.relational import aggregate

SYMBOL_DTYPE = np.dtype("<u2")

_SYMBOLS_PER_BATCH = 250_000
# Training restarts the chain at this interval to vectorize across segments of a long sequence.
# No symbols are dropped, and scoring never restarts the chain.
_RESTART_INTERVAL = 1024
_INITIAL_SELF_TRANSITION_PROB = 0.995
_UNIGRAM_WEIGHT = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition (from x to) and emission (symbols x states) probabilities."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood over all state paths with the scaled forward algorithm."""
        packed = PackedSequences(lengths)
        scales = forward(
            packed,
            self.initial,
            self.transition,
            self.emission.take(symbols[packed.items], axis=0),
        )
        return np.bincount(packed.sequences, np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return expected initial, transition and emission counts, stacked with one column per state."""
        packed = PackedSequences(lengths)
        observations = symbols[packed.items].astype(np.intp)
        initial, transition, emission = (
            probs.astype(np.float32)
            for probs in (self.initial, self.transition, self.emission)
        )
        posteriors = forward_backward(
            packed, initial, transition, emission.take(observations, axis=0)
        )
        emission_counts = np.stack(
            [
                np.bincount(observations, weights, len(emission))
                for weights in posteriors.states.T
            ],
            axis=1,
        )
        return np.vstack(
            [
                posteriors.states[packed.first].sum(axis=0),
                posteriors.transitions,
                emission_counts,
            ]
        )


def baum_welch(
    sequences: DataFrame,
    unigram_probs: np.ndarray,
    *,
    states: int,
    iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column, which holds :data:`SYMBOL_DTYPE` arrays as bytes.

    ``unigram_probs`` is each symbol's marginal probability. Emissions start as random perturbations
    of it, with high self-transition probabilities, so states quickly specialize by language and
    style. Emissions are interpolated with the unigram distribution to avoid zero probabilities.
    Each iteration is one pass over the data, in which each task returns one table of counts.
    """
    noise = np.random.default_rng(seed).lognormal(0, 0.5, (len(unigram_probs), states))
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    model = HiddenMarkovModel(
        np.full(states, 1 / states),
        transition,
        _normalize_counts(unigram_probs[:, None] * noise, axis=0),
    )
    for _ in range(iterations):
        initial_counts, transition_counts, emission_counts = np.split(
            _compute_expected_counts(sequences, model), [1, 1 + states]
        )
        estimated_emission = _normalize_counts(
            emission_counts + unigram_probs[:, None], axis=0
        )
        emission = (
            1 - _UNIGRAM_WEIGHT
        ) * estimated_emission + _UNIGRAM_WEIGHT * unigram_probs[:, None]
        model = HiddenMarkovModel(
            _normalize_counts(initial_counts[0] + 0.1, axis=0),
            _normalize_counts(transition_counts + 0.1, axis=1),
            emission,
        )
    return model


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    n_symbols, n_states = model.emission.shape
    shape = (1 + n_states + n_symbols, n_states)
    state_columns = [f"state_{state}" for state in range(n_states)]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for symbols, lengths in _iter_segment_batches(batch["symbols"].to_pylist()):
                counts += model.expected_counts(symbols, lengths)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *state_columns]
        )

    partial_counts = sequences.mapInArrow(
        accumulate_counts,
        ", ".join(["line long", *(f"{name} double" for name in state_columns)]),
    )
    summed = aggregate(
        partial_counts, "line", **{name: f"sum({name})" for name in state_columns}
    ).toArrow()
    totals = np.zeros(shape)
    totals[summed["line"].to_numpy()] = np.stack(
        [summed[name].to_numpy() for name in state_columns], axis=1
    )
    return totals


def _iter_segment_batches(
    sequences: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split sequences at the restart interval and yield bounded batches of symbols and segment lengths."""
    symbols = np.frombuffer(b"".join(sequences), SYMBOL_DTYPE)
    sequence_lengths = np.array(
        [len(sequence) // SYMBOL_DTYPE.itemsize for sequence in sequences]
    )
    n_segments = -(-sequence_lengths // _RESTART_INTERVAL)
    lengths = np.minimum(
        sequence_lengths[counts_to_group_ids(n_segments)]
        - indices_within_groups(n_segments) * _RESTART_INTERVAL,
        _RESTART_INTERVAL,
    )
    offsets = counts_to_offsets(lengths)
    for batch_slice in slice_by_size(lengths, _SYMBOLS_PER_BATCH):
        yield symbols[offsets[batch_slice.start] : offsets[batch_slice.stop]], lengths[
            batch_slice
        ]
