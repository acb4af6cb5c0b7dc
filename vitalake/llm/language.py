"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. One logistic classifier per bit predicts that bit from a
text's n-grams, and the nearest codeword is selected, so a few bit errors are tolerated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalake.llm.batches import TextBatch
from vitalake.llm.frames import annotate
from vitalake.llm.optimize import minimize
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import broadcast_if_small, materialize
from vitalake.session import scratch_scope

UNDETERMINED = "und"

_SPACE = ord(" ")
# Keep lowercase letters and non-ASCII bytes; treat every other byte as a word separator.
_LETTER_BYTE_MAP = np.array(
    [byte if byte > 127 or chr(byte).islower() else _SPACE for byte in range(256)],
    np.uint32,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = (2, 8)
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageClassifier:
    """An ECOC model with a ``code`` matrix of 1 and -1 and classifier ``weights`` (n-grams x bits).

    ``trust`` (languages x bits) is each bit's training accuracy, normalised to sum to 1 per language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability from the accuracy-weighted logistic loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (self.trust * (self.code == bit)).T
            for bit in (1, -1)
        )
        # Codewords differ in about half their bits, so doubling the loss difference gives the log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def generate_codewords(num_classes: int) -> np.ndarray:
    """Generate codewords differing in at least half their bits: exhaustive for up to 5 classes, else Hadamard."""
    rows = (
        (1 << np.arange(num_classes)) >> 1
        if num_classes <= 5
        else np.arange(num_classes)
    )
    columns = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, -1, 1)


def fit_language_classifier(
    docs: DataFrame, *, max_documents: int = 2000, buckets: int = 4096, l2: float = 0.02
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Up to ``max_documents`` distinct texts are sampled by hash, roughly balanced across languages.
    Each text is augmented with two short excerpts so the model also handles short inputs.
    The sample uses 12 bytes per document per n-gram bucket on the submitting machine.
    """
    valid = docs.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    labelled = project(
        valid,
        lang="string(lang)",
        text="string(text)",
        draw="xxhash64(text) / pow(2, 64) + 0.5",
    )
    with scratch_scope(docs.sparkSession):
        lang_stats = materialize(
            aggregate(
                labelled, "lang", texts="count(DISTINCT draw)", lowest="min(draw)"
            )
        )
        docs_per_lang = max_documents / max(lang_stats.count(), 1)
        ranked = with_columns(
            labelled.join(broadcast_if_small(lang_stats), "lang"),
            place="(draw - lowest) * texts",
        )
        sampled = (
            ranked.filter(f"place < {docs_per_lang}")
            .distinct()
            .orderBy("place", "lang")
            .limit(max_documents)
        )
        with_profiles = annotate(
            sampled.select("lang", "place", "text").repartition(
                docs.sparkSession.sparkContext.defaultParallelism
            ),
            lambda texts: {"profiles": _build_training_profiles(texts, buckets)},
            pa.schema({"profiles": pa.binary()}),
        )
        sample = (
            with_profiles.drop("text")
            .toArrow()
            .sort_by([("lang", "ascending"), ("place", "ascending")])
        )

    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    labels = np.repeat(labels, 1 + len(_EXCERPT_WORDS))
    profiles = np.frombuffer(
        b"".join(sample["profiles"].to_pylist()), np.uint8
    ).reshape(-1, buckets)
    features = _normalize_rows(profiles.astype(np.float32))
    code = generate_codewords(len(languages))
    weights = _fit_bit_classifiers(features, code[labels].astype(np.float32), l2)
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, labels, (features @ weights) * code[labels] > 0)
    return LanguageClassifier(
        languages.tolist(),
        code,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, model: LanguageClassifier, *, min_lead: float = 0.5
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_lead``. Exact
    ties go to the language that sorts first. Texts that are null or have no letters get ``und`` with
    score 0 and are marked ambiguous; the same applies to all texts if the model has no languages.
    Rows are classified independently, so duplicates get the same result and empty input stays empty.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        probs = np.zeros((len(texts), len(labels) + 1))
        if model.languages:
            probs[:, :-2] = model.decode(
                compute_ngram_profiles(texts, len(model.weights)) @ model.weights
            )
        probs[
            ~pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ] = 0
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        label_indices = np.where(top_prob > 0, probs.argmax(axis=1), -1)
        return {
            "lang_pred": labels[label_indices],
            "score": top_prob,
            "ambiguous": top_prob - second_prob < min_lead,
        }

    return annotate(docs, predict_batch, _PREDICTION_SCHEMA)


def compute_ngram_profiles(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return each text's square-root relative frequencies of hashed, within-word byte 1- to 4-grams."""
    batch = TextBatch(pc.utf8_lower(texts))
    letters = np.append(np.full(3, _SPACE, np.uint32), _LETTER_BYTE_MAP[batch.data])
    row_offsets = np.repeat(
        np.arange(len(batch), dtype=np.uint32) * buckets, np.diff(batch.bounds)
    )
    counts = np.zeros(len(batch) * buckets, np.float32)
    ngrams = np.zeros(len(row_offsets), np.uint32)
    within_word = np.ones(len(row_offsets), bool)
    for lag in range(4):
        lagged = letters[3 - lag : len(letters) - lag]
        ngrams |= lagged << 8 * lag
        flat_indices = row_offsets + ((ngrams * _HASH_MULTIPLIER) >> 12) % buckets
        counts += np.bincount(
            flat_indices[within_word] if lag > 1 else flat_indices,
            minlength=len(counts),
        )
        if lag:
            within_word &= lagged != _SPACE
    counts = counts.reshape(len(batch), buckets)
    counts[
        :,
        ((np.array([_SPACE, _SPACE * 257], np.uint32) * _HASH_MULTIPLIER) >> 12)
        % buckets,
    ] = 0
    return _normalize_rows(np.sqrt(counts, out=counts))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-9)[:, None]
    return matrix


def _build_training_profiles(texts: pa.Array, buckets: int) -> list[bytes]:
    """Serialize the n-gram profiles of each text and its mid-text excerpts, using one byte per bucket."""
    serialized = []
    for text in texts.to_pylist():
        words = text.split()
        excerpts = [
            " ".join(words[len(words) // (i + 2) :][:size])
            for i, size in enumerate(_EXCERPT_WORDS)
        ]
        profiles = compute_ngram_profiles(pa.array([text, *excerpts]), buckets)
        scaled = 255 * profiles / np.maximum(profiles.max(axis=1, keepdims=True), 1e-9)
        serialized.append(scaled.round().astype(np.uint8).tobytes())
    return serialized


def _fit_bit_classifiers(
    features: np.ndarray, bits: np.ndarray, l2: float
) -> np.ndarray:
    """Fit one L2-regularised logistic regression for each column of ``bits``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -bits * (features @ weights))
        gradient = ((bits * np.expm1(-losses)).T @ features).T + l2 * weights
        return (
            float(losses.sum(dtype=float) + l2 * np.vdot(weights, weights) / 2),
            gradient,
        )

    initial_weights = np.zeros((features.shape[1], bits.shape[1]), np.float32)
    return minimize(objective, initial_weights, iterations=30).astype(float)
