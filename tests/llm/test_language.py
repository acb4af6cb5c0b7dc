"""Tests for language identification, evaluated by held-out accuracy. The toy languages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, rows
from vitalake.llm.language import (
    LanguageClassifier,
    generate_codewords,
    fit_language_classifier,
    identify_language,
    compute_ngram_profiles,
)
from vitalake.llm.queries import document_languages, read_table

ALPHABETS = {
    "aa": "aeklm",
    "bb": "aerst",
    "cc": "ouklm",
    "dd": "ourst",
    "ee": "aoфыж",
    "ff": "中文字",
    "gg": "iyzwv",
}


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(count):
    codewords = generate_codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(count, dtype=bool)
    ]
    assert (
        distances.min() >= codewords.shape[1] / 2
        and (codewords.min(axis=0) < codewords.max(axis=0)).all()
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(4)
    uniform_model = LanguageClassifier(
        list("abcd"), codewords, np.zeros((1, 7)), np.full((4, 7), 1 / 7)
    )
    assert (
        uniform_model.decode(3.0 * codewords[2] * (1 - 2 * np.eye(7))).argmax(axis=1)
        == 2
    ).all()

    unreliable_bits = np.flatnonzero(codewords[1] != codewords[2])[:3]
    margins = 3.0 * codewords[[2]]
    bit_weights = uniform_model.trust.copy()
    margins[0, unreliable_bits] *= -1
    bit_weights[2], bit_weights[2, unreliable_bits] = 1 / 4, 0
    assert uniform_model.decode(margins).argmax() == 1
    assert (
        LanguageClassifier(
            uniform_model.languages, codewords, uniform_model.weights, bit_weights
        )
        .decode(margins)
        .argmax()
        == 2
    )


def test_ngram_profile_is_independent_of_other_texts_in_batch():
    texts = pa.array(["ab", "c", None, "", "Déjà vu", "x"])
    unbatched_profiles = [
        compute_ngram_profiles(texts[i : i + 1], 512)[0] for i in range(len(texts))
    ]
    assert compute_ngram_profiles(texts, 512) == pytest.approx(
        np.array(unbatched_profiles)
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )

    ((held_out_fraction, accuracy, min_score, max_score),) = rows(
        predictions_df,
        "avg(int(held_out))",
        "avg(int(lang = lang_pred)) FILTER (WHERE held_out AND text IS NOT NULL)",
        "min(score)",
        "max(score)",
    )
    assert (
        0.2 < held_out_fraction < 0.3
        and accuracy >= 0.97
        and 0 <= min_score <= max_score <= 1
    )


def test_learns_rare_languages_and_flags_mixed_texts_as_ambiguous(spark):
    train_rows = [
        (i, generate_text(i, 30, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 6 + ["aa"] * 500)
    ]
    test_rows = [
        (i, generate_text(900 + i, 12, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    foreign_prefix_row = (
        7,
        f"{generate_text(1, 300, ALPHABETS['aa'])} {generate_text(2, 20_000, ALPHABETS['gg'])}",
        "gg",
    )
    mixed_row = (
        8,
        f"{generate_text(3, 50, ALPHABETS['aa'])} {generate_text(4, 50, ALPHABETS['gg'])}",
        None,
    )

    model = fit_language_classifier(
        make_documents_df(spark, train_rows), max_documents=49
    )

    predictions_df = identify_language(
        make_documents_df(spark, [*test_rows, foreign_prefix_row, mixed_row]), model
    )
    assert_same_rows(
        rows(predictions_df, "lang = lang_pred", "ambiguous"),
        [(True, False)] * 8 + [(None, True)],
    )


def test_handles_edge_case_rows(spark, odd_docs):
    docs = odd_docs.unionByName(
        make_documents_df(spark, [(0, "12 + 3 😀", "en")], clashing=True)
    )

    predictions_df = identify_language(docs, fit_language_classifier(docs))

    expected_rows = [
        (row[0], "und", True) if row[0] in range(4) else (row[0], row[2], False)
        for row in [*EDGE_CASE_ROWS, (0,)]
    ]
    assert_same_rows(
        rows(predictions_df, "doc_id", "lang_pred", "score = 0"), expected_rows
    )


def test_handles_single_language_or_empty_training_set(spark, no_docs):
    docs = make_documents_df(spark, [(1, "word", "en")])
    empty_model = fit_language_classifier(no_docs)

    assert rows(
        identify_language(docs, fit_language_classifier(docs)), "lang_pred", "score"
    ) == [("en", 1.0)]
    assert rows(identify_language(docs, empty_model), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert rows(identify_language(no_docs, empty_model)) == []
