"""Text scoring with a hidden Markov language model and a unigram baseline.

Each text is tokenized into words (A-Z lowercased) followed by an end token, all represented as
64-bit hashes. The most frequent tokens each get their own HMM symbol. The rest share one symbol and
split its probability in proportion to their smoothed counts, so the model covers the full vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.batches import (
    to_list_array,
    counts_to_offsets,
    group_sums,
    hash_lowercase_words,
    iter_text_batches,
)
from vitalake.llm.frames import TEXT_BATCH_BYTES, annotate, pack_payload, unpack_payload
from vitalake.llm.markov import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import materialize
from vitalake.session import scratch_scope

SMOOTHING = 0.1

_END_TOKEN = 0
_BATCHES_PER_COUNT = 32
_SCORING_BATCH_BYTES = 4 << 20
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "base": pa.float64(),
        "score": pa.float64(),
        "rare": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``tokens`` sorted by descending ``counts``; the first ``symbols`` have their own HMM symbol.

    ``total`` and ``distinct`` cover all training tokens, including rare ones.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: int
    total: int
    distinct: int

    @property
    def mass(self) -> float:
        """The sum of all smoothed counts, including one extra entry for unseen tokens."""
        return self.total + SMOOTHING * (self.distinct + 1)

    @cached_property
    def symbol_masses(self) -> np.ndarray:
        """The smoothed count of each symbol, with the shared symbol last."""
        top_counts = self.counts[: self.symbols]
        return np.append(
            top_counts + SMOOTHING,
            self.total
            - top_counts.sum()
            + SMOOTHING * (self.distinct + 1 - self.symbols),
        )

    @cached_property
    def log_counts(self) -> np.ndarray:
        """The log10 smoothed counts, indexed by rank. Rare tokens are treated as unseen here."""
        return np.log10(np.append(self.counts, 0) + SMOOTHING)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or ``len(self.tokens)`` if it is rare or unseen."""
        indices = self._index.get_indexer(tokens)
        return np.where(indices < 0, len(self.tokens), indices)


@dataclass(frozen=True)
class LanguageModel:
    """The full ``token``/``count`` table, plus the bounded-size vocabulary and HMM sent to each task."""

    counts: DataFrame
    vocabulary: Vocabulary
    chain: HiddenMarkovModel


def fit_language_model(
    docs: DataFrame,
    *,
    states: int = 8,
    iterations: int = 5,
    symbols: int = 32_767,
    frequent_tokens: int = 500_000,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train the HMM on all of them.

    Up to ``symbols`` tokens that occur more than once get their own symbol. Counts for up to
    ``frequent_tokens`` tokens are sent to each task; the rest are looked up with a join. Null text
    is treated as empty, duplicate rows all count, and empty input yields a model that scores every text 0.
    """
    if symbols > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(f"At most {np.iinfo(SYMBOL_DTYPE).max} symbols are supported")
    texts = project(docs, text="string(text)")
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(aggregate(partial_counts, "token", count="sum(count)"))
    vocabulary = _build_vocabulary(counts, frequent_tokens, symbols)
    symbol_index = pd.Index(vocabulary.tokens[: vocabulary.symbols])

    def encode_batch(text_batch: pa.Array) -> dict[str, list[bytes]]:
        tokens, offsets = _tokenize(text_batch)
        encoded = (symbol_index.get_indexer(tokens) % (len(symbol_index) + 1)).astype(
            SYMBOL_DTYPE
        )
        return {
            "symbols": [
                sequence.tobytes() for sequence in np.split(encoded, offsets[1:-1])
            ]
        }

    with scratch_scope(docs.sparkSession):
        sequences = materialize(
            annotate(texts, encode_batch, pa.schema({"symbols": pa.binary()})).drop(
                "text"
            )
        )
        unigram_probs = vocabulary.symbol_masses / vocabulary.mass
        hmm = baum_welch(
            sequences, unigram_probs, states=states, iterations=iterations, seed=seed
        )
    return LanguageModel(counts, vocabulary, hmm)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` column with token counts and language model scores.

    * ``n_tokens`` and ``n_known``: the number of tokens, and how many were seen in training.
    * ``base_score``: the log10 probability under the smoothed unigram model.
    * ``score``: the exact log10 probability under the hidden Markov model.

    Null or empty text is scored as just the end token. Rows are scored independently, regardless of
    other columns or duplicates, and empty input returns an empty result. Only rare tokens are
    shuffled for the join with the counts table, so frequent words cannot become hot keys.
    """
    vocabulary, hmm = model.vocabulary, model.chain

    def score_batch(texts: pa.Array) -> dict[str, object]:
        tokens, offsets = _tokenize(texts)
        ranks = vocabulary.ranks(tokens)
        lengths = np.diff(offsets)
        log_counts = vocabulary.log_counts[ranks]
        is_rare = ranks == len(vocabulary.tokens)
        conditional_log_probs = np.where(
            ranks < vocabulary.symbols,
            0,
            log_counts - np.log10(vocabulary.symbol_masses[-1]),
        )
        hmm_log_likelihoods = hmm.log10_likelihood(
            np.minimum(ranks, vocabulary.symbols), lengths
        )
        return {
            "n_tokens": lengths,
            "base": group_sums(log_counts, offsets)
            - lengths * np.log10(vocabulary.mass),
            "score": hmm_log_likelihoods + group_sums(conditional_log_probs, offsets),
            "rare": to_list_array(
                tokens[is_rare], counts_to_offsets(group_sums(is_rare, offsets))
            ),
        }

    # Blank the text in the payload so it is not materialized with the pass-through columns.
    packed = pack_payload(docs, text="text").withColumn(
        "payload", F.col("payload").withField("text", F.lit(""))
    )
    scored = annotate(
        packed, score_batch, _PARTIAL_SCORE_SCHEMA, _SCORING_BATCH_BYTES
    ).drop("text")
    partial_scores = materialize(
        with_columns(scored, row="monotonically_increasing_id()", n_rare="size(rare)")
    )

    # Rare tokens were scored as unseen. For those seen in training, add the same correction to both scores.
    known_rare_tokens = project(partial_scores, "row", token="explode(rare)").join(
        model.counts, "token"
    )
    corrections = aggregate(
        known_rare_tokens,
        "row",
        known="count(*)",
        gain=f"sum(log10(1 + count / double({SMOOTHING})))",
    )
    return unpack_payload(
        partial_scores.join(corrections, "row", "left"),
        n_tokens="n_tokens",
        n_known="n_tokens - n_rare + coalesce(known, 0)",
        base_score="base + coalesce(gain, 0)",
        score="score + coalesce(gain, 0)",
    ).drop("text")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = hash_lowercase_words(texts)
    return np.insert(
        word_hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_batches = (
        _tokenize(texts)[0]
        for batch in batches
        for texts in iter_text_batches(batch["text"], TEXT_BATCH_BYTES)
    )
    for tokens in map(np.concatenate, batched(token_batches, _BATCHES_PER_COUNT)):
        tokens.sort()
        run_starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        yield pa.record_batch(
            {
                "token": tokens[run_starts],
                "count": np.diff(run_starts, append=len(tokens)),
            }
        )


def _build_vocabulary(counts: DataFrame, limit: int, symbols: int) -> Vocabulary:
    """Collect at most ``limit`` tokens, using a histogram of counts to choose the minimum count."""
    totals = aggregate(
        counts, total="coalesce(sum(count), 0)", kinds="count(*)"
    ).first()
    histogram = (
        aggregate(counts, "count", kinds="count(*)")
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    eligible_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["kinds"].to_numpy()) <= limit
    ]
    min_count = max(2, eligible_counts.min(initial=totals.total + 1))
    frequent = (
        counts.where(f"count >= {min_count}")
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    tokens = frequent["token"].to_numpy()
    frequent_counts = frequent["count"].to_numpy()
    return Vocabulary(
        tokens, frequent_counts, min(symbols, len(frequent)), totals.total, totals.kinds
    )
