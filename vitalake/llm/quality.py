"""Document quality scoring: two heuristic filters, then boosted trees over full-text statistics."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.batches import (
    GOLDEN_GAMMA,
    Spans,
    TextBatch,
    group_sums,
    counts_to_group_ids,
    indices_within_groups,
    hash_windows,
)
from vitalake.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from vitalake.llm.frames import annotate
from vitalake.operators.relational import aggregate

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is a ratio of counts: (numerator, denominator, monotonic constraint). With -1, a higher
# ratio never raises the score; with 1, it never lowers it.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "lines", -1),
    ("capitals", "word_chars", -1),
    ("digits", "word_chars", -1),
    ("exclamations", "n_words", -1),
    ("letters", "word_chars", 1),
    ("distinct_words", "n_words", 0),
    ("short_words", "n_words", 0),
    ("full_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "lines", 0),
)

# Byte values included in each count. Non-ASCII code points are counted by their UTF-8 lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "exclamations": b"!",
    "full_stops": b".",
}
_NGRAM_SIZE = 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a ``quality`` classifier (1 good, 0 bad) on ``docs`` joined to ``labels`` by ``doc_id``.

    At most ``max_labels`` documents are sampled by ID hash. Null labels and labels with no matching
    document are ignored. Duplicate IDs count once, using the lowest label. Without any labels, the
    model scores every document 0.5 and therefore rejects none.
    """
    deduped_labels = aggregate(
        labels.where("quality IS NOT NULL"), "doc_id", quality="min(int(quality))"
    )
    matched_labels = deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    features_df = annotate(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        lambda texts: {
            "features": list(_build_feature_matrix(compute_document_counts(texts)))
        },
        pa.schema({"features": pa.list_(pa.float64())}),
    )
    sample = (
        aggregate(features_df, "doc_id", "quality", features="min(features)")
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    monotone_constraints = np.array([direction for _, _, direction in FEATURES])
    return fit_trees(
        features, sample["quality"].to_numpy() > 0, monotone_constraints, settings
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add text statistics, a quality score and filter flags in one pass, without a shuffle.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them.
    * ``n_symbols``: the number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words in any trigram that occurs more than once in the text.
    * ``base_failed``: there are fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeats.
    * ``quality_score``: the predicted probability that the document is good.
    * ``kept``: the document passes both heuristic filters and scores at least ``min_score``.

    A null or empty text has zero counts and fails. Rows are scored independently, so duplicates
    get identical results and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = compute_document_counts(texts)
        n_words = counts["n_words"]
        failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        score = model.probability(_build_feature_matrix(counts))
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "quality_score": score,
        }

    result_fields = {
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "quality_score": pa.float64(),
    }
    return annotate(
        docs,
        score_batch,
        pa.schema(dict.fromkeys(COUNT_COLUMNS, pa.int64()) | result_fields),
    )


def compute_document_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the heuristic filters and model features."""
    batch = TextBatch(texts)
    histograms = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(batch.data, batch.bounds[1:-1])
        ]
    )
    counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }

    words, lines = batch.words(), batch.lines()
    word_hashes = _hash_spans_per_text(batch, words)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line = pd.Index(_hash_spans_per_text(batch, lines)).duplicated()
    return counts | {
        "n_words": words.counts,
        "n_repeat_words": group_sums(
            _repeated_ngram_mask(word_hashes, words.counts), words.bounds
        ),
        "distinct_words": group_sums(
            ~pd.Series(word_hashes).duplicated().to_numpy(), words.bounds
        ),
        "short_words": group_sums(words.ends - words.starts <= 3, words.bounds),
        "lines": group_sums(has_word, lines.bounds),
        "n_dup_lines": group_sums(has_word & is_duplicate_line, lines.bounds),
    }


def _hash_spans_per_text(batch: TextBatch, spans: Spans) -> np.ndarray:
    """Hash spans with a per-text salt, so identical spans only match within the same text."""
    return (
        batch.hashes(spans)
        + counts_to_group_ids(spans.counts).view(np.uint64) * GOLDEN_GAMMA
    )


def _repeated_ngram_mask(word_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        indices_within_groups(counts) + _NGRAM_SIZE <= np.repeat(counts, counts)
    )
    ngram_hashes = pd.Series(hash_windows(word_hashes, _NGRAM_SIZE)[starts])
    mask = np.zeros(len(word_hashes), bool)
    mask[
        starts[ngram_hashes.duplicated(keep=False).to_numpy(), None]
        + np.arange(_NGRAM_SIZE)
    ] = True
    return mask


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [counts[numer] / np.maximum(counts[denom], 1) for numer, denom, _ in FEATURES],
        axis=1,
    )
