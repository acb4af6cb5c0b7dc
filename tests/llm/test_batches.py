"""Tests for the vectorized kernels against plain Python reference implementations."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, split_words
from vitalake.llm.batches import (
    TextBatch,
    counts_to_offsets,
    hash_lowercase_words,
    slice_by_size,
)
from vitalake.llm.chains import PackedSequences, forward_backward, viterbi
from vitalake.llm.optimize import minimize

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00 \n\t\x0b\x1c #.", max_size=60),
    min_size=1,
    max_size=6,
)
fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_lowercase_words(
        pa.array(["left out", *texts], pa.string())[1:]
    )

    words = [split_words(ascii_lower(text)) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(itertools.chain(*words), hashes.tolist(), strict=True))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(itertools.chain(*words)))


def test_long_span_hashes_depend_on_every_byte_and_on_block_order():
    lines = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "",
        *("x" * i + "y" + "x" * (40 - i) for i in range(41)),
    ]
    batch = TextBatch(pa.array(["\n".join(lines)]))
    assert len(set(batch.hashes(batch.lines()).tolist())) == len(lines)


def test_slices_respect_size_limit_except_for_single_oversized_items():
    assert list(slice_by_size(np.array([3, 3, 20, 0, 4, 2, 1]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    initial = rng.random(3)
    transition = rng.random((3, 3))
    weights = rng.random((lengths.sum(), 3))
    layout = PackedSequences(lengths)

    result = forward_backward(layout, initial, transition, weights[layout.items])
    decoded = viterbi(
        layout, np.log(initial), np.log(transition), np.log(weights[layout.items])
    )

    log_weight = 0.0
    state_posteriors = np.zeros_like(weights)
    transition_counts = np.zeros((3, 3))
    best_states = []
    for start, length in zip(
        counts_to_offsets(lengths)[:-1][lengths > 0], lengths[lengths > 0], strict=True
    ):
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        items = start + np.arange(length)
        transition_weights = transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        path_weights = (
            initial[paths[:, 0]]
            * transition_weights
            * weights[items, paths].prod(axis=1)
        )
        log_weight += np.log(path_weights.sum())
        best_states += paths[path_weights.argmax()].tolist()
        np.add.at(
            state_posteriors, (items, paths), path_weights[:, None] / path_weights.sum()
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_weights[:, None] / path_weights.sum(),
        )
    assert result.log_weight == pytest.approx(log_weight)
    assert result.states == pytest.approx(
        state_posteriors[layout.items]
    ) and result.transitions == pytest.approx(transition_counts)
    assert decoded.tolist() == np.array(best_states)[layout.items].tolist()


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(1)
    design = rng.normal(size=(30, 5))
    target = rng.normal(size=30)

    def objective(coefficients):
        residual = design @ coefficients - target
        return residual @ residual / 2, design.T @ residual

    assert minimize(objective, np.zeros(5), 50) == pytest.approx(
        np.linalg.lstsq(design, target)[0], abs=1e-2
    )
