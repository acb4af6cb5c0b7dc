"""A linear-chain conditional random field (CRF) that tags text spans using word-shape features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from vitalake.llm.batches import NEWLINE, TextBatch, hash_ranges
from vitalake.llm.chains import PackedSequences, forward_backward, viterbi
from vitalake.llm.optimize import minimize

# Each (attribute, offset) template reads an attribute of the token at that offset in the same line.
FEATURE_TEMPLATES = (
    *(("shape", offset) for offset in (-2, -1, 0, 1, 2)),
    *(("pattern", offset) for offset in (0, 1)),
    *(("word", offset) for offset in (-2, -1, 0, 1)),
    ("mixture", 0),
)

_SEPARATORS = (string.whitespace + '!"#$%&*,;<=>?[]{|}').encode()
_IS_TOKEN_BYTE = np.array([byte not in _SEPARATORS for byte in range(256)])
_TRAILING_PUNCTUATION = b".:)'"
_BYTE_TO_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Map uppercase letters to X, lowercase and non-ASCII bytes to x, and digits to 9. Symbols are unchanged.
_CHAR_CLASSES = {
    "X": string.ascii_uppercase.encode(),
    "x": string.ascii_lowercase.encode(),
    "9": string.digits.encode(),
}
_BYTE_TO_CLASS = np.where(np.arange(256) < 128, np.arange(256), ord("x")).astype(
    np.uint8
)
_CHAR_CLASS_BITS = np.zeros(256, np.uint8)
for _sign, _members in _CHAR_CLASSES.items():
    _BYTE_TO_CLASS[list(_members)] = ord(_sign)
_CHAR_CLASS_BITS[list(b"Xx9@:+-_")] = 1 << np.arange(8)
_LENGTH_BUCKETS = np.searchsorted([1, 2, 3, 5, 8, 12, 19, 31], np.arange(33)).astype(
    np.uint64
)
_UNKNOWN, _OFF_LINE = 0, 1


class Span(NamedTuple):
    """A labelled text span with code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


class Tokens:
    """The tokens in a batch of texts, grouped by line, with integer-encoded attributes.

    For ``Dr.`` and ``555-0199``, ``pattern`` is ``Xx.`` and ``999-9999``, while ``shape`` collapses
    repeats to give ``Xx.`` and ``9-9``. ``mixture`` combines the character classes present with a
    length bucket. The lowercased ``word`` captures frequent cues such as titles.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.batch = batch = TextBatch(texts)
        self.starts, self.ends, self.bounds = batch.runs(
            _IS_TOKEN_BYTE.take(batch.data)
        )
        line_ends = np.searchsorted(self.starts, np.flatnonzero(batch.data == NEWLINE))
        self.line_lengths = np.diff(line_ends, prepend=0)
        self.opens_line = np.zeros(len(self.starts) + 1, bool)
        self.opens_line[0] = self.opens_line[line_ends] = True

    def attributes(self) -> dict[str, np.ndarray]:
        """Return the per-token values of each attribute."""
        data = self.batch.data
        starts = self.starts
        ends = self.ends
        classes = _BYTE_TO_CLASS.take(data)
        is_run_start = classes != np.roll(classes, 1)
        run_ids = np.cumsum(is_run_start, dtype=np.int32)
        class_bits = np.bitwise_or.reduceat(_CHAR_CLASS_BITS.take(classes), starts)
        return {
            "shape": hash_ranges(
                classes[is_run_start],
                run_ids[starts] - np.int64(1),
                run_ids[ends] - np.int64(1),
            ),
            "pattern": hash_ranges(classes, starts, ends),
            "word": hash_ranges(_BYTE_TO_LOWER.take(data), starts, ends),
            "mixture": _LENGTH_BUCKETS.take(ends - starts, mode="clip") << 8
            | class_bits,
        }

    def features(
        self, vocabs: dict[str, pd.Index], order: np.ndarray
    ) -> list[np.ndarray]:
        """Return each token's row index into each template's weight table, in the given token order."""
        rows = {}
        for name, values in self.attributes().items():
            indices = vocabs[name].get_indexer(values)
            rows[name] = np.where(indices < 0, _UNKNOWN, indices + 2).astype(np.int32)
        return [
            self._shifted(rows[name], offset).take(order)
            for name, offset in FEATURE_TEMPLATES
        ]

    def code_points(self) -> np.ndarray:
        """Return the starting byte offset of each code point in the batch."""
        return np.flatnonzero(self.batch.data & 0xC0 != 0x80)

    def _shifted(self, rows: np.ndarray, offset: int) -> np.ndarray:
        at_line_boundary = self.opens_line[1:] if offset > 0 else self.opens_line[:-1]
        for _ in range(abs(offset)):
            rows = np.roll(rows, -np.sign(offset))
            rows[at_line_boundary] = _OFF_LINE
        return rows


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with BIO states: 0 is outside, and for kind ``k``, ``2k + 1`` is begin and ``2k + 2`` inside."""

    kinds: list[str]
    known: dict[str, pd.Index]
    initial: np.ndarray
    transition: np.ndarray
    weights: list[np.ndarray]

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, using Viterbi decoding on each line."""
        tokens = Tokens(texts)
        layout = PackedSequences(tokens.line_lengths)
        scores = _emission_scores(
            self.weights, tokens.features(self.known, layout.items)
        )
        states = np.zeros(len(scores) + 1, int)
        states[layout.items] = viterbi(layout, self.initial, self.transition, scores)

        kind_ids = (states - 1) // 2
        boundaries = np.flatnonzero(
            tokens.opens_line | (states % 2 == 1) | (kind_ids != np.roll(kind_ids, 1))
        )
        is_entity = states[boundaries[:-1]] > 0
        spans_by_text = [[] for _ in range(len(texts))]
        byte_offsets = tokens.code_points() if is_entity.any() else None
        for start_token, end_token in zip(
            boundaries[:-1][is_entity], boundaries[1:][is_entity], strict=True
        ):
            text_idx = np.searchsorted(tokens.bounds, start_token, side="right") - 1
            start = tokens.starts[start_token]
            if (
                content := tokens.batch.data[start : tokens.ends[end_token - 1]]
                .tobytes()
                .rstrip(_TRAILING_PUNCTUATION)
            ):
                text_start, *bounds = np.searchsorted(
                    byte_offsets,
                    [tokens.batch.bounds[text_idx], start, start + len(content)],
                )
                spans_by_text[text_idx].append(
                    Span(
                        self.kinds[kind_ids[start_token]],
                        *(int(bound - text_start) for bound in bounds),
                    )
                )
        return spans_by_text


def fit_tagger(
    texts: pa.Array,
    spans: Sequence[Sequence[Span]],
    *,
    min_count: int = 5,
    l2: float = 0.1,
    iterations: int = 50,
) -> Tagger:
    """Fit the CRF by maximising the conditional likelihood of the labelled spans.

    Attribute values seen fewer than ``min_count`` times share the out-of-vocabulary weights.
    """
    tokens = Tokens(texts)
    vocabs = {}
    for name, values in tokens.attributes().items():
        distinct, counts = np.unique(values, return_counts=True)
        vocabs[name] = pd.Index(distinct[counts >= min_count])
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    layout = PackedSequences(tokens.line_lengths)
    table_sizes = [len(vocabs[name]) + 2 for name, _ in FEATURE_TEMPLATES]
    gold = _gold_states(tokens, spans, kinds)[layout.items]
    objective = _NegativeLogLikelihood(
        layout,
        tokens.features(vocabs, layout.items),
        gold,
        2 * len(kinds) + 1,
        table_sizes,
        l2,
    )
    parameters = minimize(objective, np.zeros_like(objective.observed), iterations)
    return Tagger(kinds, vocabs, *objective.unpack(parameters.astype(np.float32)))


def _emission_scores(
    weights: list[np.ndarray], features: list[np.ndarray]
) -> np.ndarray:
    scores = np.zeros((len(features[0]), weights[0].shape[1]), weights[0].dtype)
    for table, rows in zip(weights, features, strict=True):
        scores += table.take(rows, axis=0)
    return scores


def _gold_states(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    """Return each token's gold BIO state. Any token that overlaps a span is labelled as part of it."""
    states = np.zeros(len(tokens.starts), int)
    byte_offsets = tokens.code_points()
    text_starts = np.searchsorted(byte_offsets, tokens.batch.bounds)
    for text_idx, text_spans in enumerate(spans):
        text_byte_offsets = byte_offsets[
            text_starts[text_idx] : text_starts[text_idx + 1]
        ]
        for span in text_spans:
            start, end = text_byte_offsets.take([span.start, span.end], mode="clip")
            span_states = states[
                np.searchsorted(tokens.ends, start, side="right") : np.searchsorted(
                    tokens.starts, end
                )
            ]
            span_states[:] = 2 * kinds.index(span.kind) + 2
            span_states[:1] -= 1
    return states


class _NegativeLogLikelihood:
    """L2-regularised negative log-likelihood, with all parameters stacked in one matrix with a column per state."""

    def __init__(
        self,
        layout: PackedSequences,
        features: list[np.ndarray],
        gold: np.ndarray,
        states: int,
        rows: list[int],
        l2: float,
    ) -> None:
        self.layout = layout
        self.features = features
        self.rows = rows
        self.l2 = l2
        self.cuts = np.cumsum([1, states, *rows[:-1]])
        transition_counts = np.zeros((states, states))
        for prev, curr in layout.steps():
            np.add.at(transition_counts, (gold[prev], gold[curr]), 1)
        self.observed = self._counts(np.eye(states)[gold], transition_counts)

    def unpack(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Split the parameters into initial scores, transition scores and per-template weights."""
        initial, transition, *weights = np.split(parameters, self.cuts)
        return initial[0], transition, weights

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        initial, transition, weights = self.unpack(parameters)
        scores = _emission_scores(weights, self.features)
        max_scores = scores.max(axis=1, keepdims=True)
        expected = forward_backward(
            self.layout,
            np.exp(initial),
            np.exp(transition),
            np.exp(scores - max_scores),
        )
        loss = (
            expected.log_weight
            + max_scores.sum()
            + np.vdot(parameters, self.l2 * parameters / 2 - self.observed)
        )
        return (
            loss,
            self._counts(expected.states, expected.transitions)
            - self.observed
            + self.l2 * parameters,
        )

    def _counts(self, states: np.ndarray, transition_counts: np.ndarray) -> np.ndarray:
        """Return the expected feature count for each parameter, given per-token state distributions."""
        probs_by_state = states.T.copy()
        emission_counts = (
            np.stack(
                [np.bincount(feature, probs, n_rows) for probs in probs_by_state],
                axis=1,
            )
            for feature, n_rows in zip(self.features, self.rows, strict=True)
        )
        return np.vstack(
            [states[self.layout.first].sum(axis=0), transition_counts, *emission_counts]
        )
