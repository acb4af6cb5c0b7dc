"""Tests for the quality rules and boosted trees. All texts, including the low-quality ones, are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.llm.test_batches import TEXTS, fast_settings
from tests.support import assert_same_rows, make_df, rows
from vitalake.llm.boosting import fit_trees
from vitalake.llm.quality import (
    COUNT_COLUMNS,
    compute_document_counts,
    fit_quality_model,
    score_quality,
)
from vitalake.llm.queries import document_quality


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@fast_settings
@given(TEXTS)
def test_document_counts_match_reference(texts):
    texts = [*texts, *(text and f"{text}\n{text}" for text in texts)]
    counts = compute_document_counts(pa.array(texts, pa.string()))
    assert list(
        zip(*(counts[name].tolist() for name in COUNT_COLUMNS), strict=True)
    ) == list(map(plain_counts, texts))


def test_document_quality_counts_match_expected_sql(spark, data_dir, expected):
    scored_df = document_quality(spark, data_dir)

    expected.check(scored_df.drop("kept", "quality_score"), "quality_counts")
    assert set(rows(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)
    model = fit_trees(features[:2000], labels[:2000], np.zeros(3, int))
    assert np.mean((model.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    features = np.random.default_rng(1).random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + features[:, 0]
        + np.cos(7 * features[:, 1]) * features[:, 2]
        - features[:, 1]
        > 0
    )

    def compute_slopes(constraints, feature_idx):
        grid = np.repeat(features[:50, None], 40, axis=1)
        grid[:, :, feature_idx] = np.linspace(0, 1, 40)
        return np.diff(
            fit_trees(features, labels, np.array(constraints))
            .probability(grid.reshape(-1, 3))
            .reshape(50, 40)
        )

    increasing = compute_slopes([1, -1, 0], 0)
    decreasing = compute_slopes([1, -1, 0], 1)
    assert (
        increasing.min() >= -1e-12
        and increasing.max() > 0.05
        and decreasing.max() <= 1e-12
        and decreasing.min() < -0.05
    )
    assert compute_slopes([0, 0, 0], 0).min() < -0.05


def test_quality_model_generalizes_to_unlabelled_documents(spark):
    transforms = [str, str, str, lambda text: text.replace(" ", "$$$ "), str.upper]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, transforms[doc_id % 5](generate_text(doc_id, 60 + doc_id)))
            for doc_id in range(200)
        ],
    )
    labels_df = make_df(
        spark, doc_id=range(100), quality=[int(doc_id % 5 < 3) for doc_id in range(100)]
    )

    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, max_labels=80)
    )

    assert_same_rows(
        rows(scored_df, "doc_id", "kept"),
        [(doc_id, doc_id % 5 < 3) for doc_id in range(200)],
    )


def test_score_quality_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = make_df(
        spark, doc_id=[1, 5, 6, 6, None, 99], quality=[None, 1, 1, 1, 0, 0]
    )

    scored_df = score_quality(odd_docs, fit_quality_model(odd_docs, labels_df))

    expected_rows = [
        (doc_id, *plain_counts(text), len(split_words(text)) >= 50, "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        rows(scored_df, "doc_id", *COUNT_COLUMNS, "kept", "payload"), expected_rows
    )
    assert set(CONFLICTING_COLUMNS) - set(scored_df.columns) == {"Kept"}


def test_score_quality_falls_back_to_rules_without_labels(spark, odd_docs, no_docs):
    model = fit_quality_model(no_docs, make_df(spark, doc_id=[1], quality=[0]))

    assert set(
        rows(score_quality(odd_docs, model), "quality_score", "kept = base_failed")
    ) == {(0.5, False)}
    assert rows(score_quality(no_docs, model)) == []
