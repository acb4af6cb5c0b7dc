"""Tests for the hidden Markov language model. The small corpora are synthetic."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, ascii_lower, split_words
from tests.support import assert_same_rows, make_df, rows
from vitalake.llm.language_model import fit_language_model, score_texts
from vitalake.llm.markov import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from vitalake.llm.queries import document_likelihoods


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_texts(
    spark, data_dir, expected
):
    scored_df = document_likelihoods(spark, data_dir)

    expected.check(scored_df.drop("score"), "unigram_scores")
    ((gain_per_token,),) = rows(
        scored_df.filter("held_out"), "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain_per_token > 0.1


def test_likelihoods_sum_to_one_and_do_not_underflow():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1, 1], 2).T
    )
    all_sequences = np.array(list(itertools.product(range(3), repeat=4)))

    assert (
        10
        ** model.log10_likelihood(all_sequences.ravel(), np.full(len(all_sequences), 4))
    ).sum() == pytest.approx(1)
    assert (
        -np.inf
        < model.log10_likelihood(
            np.tile(all_sequences.ravel(), 50), np.array([50 * all_sequences.size])
        )[0]
        < -5000
    )


def test_training_increases_likelihood_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sequences = [
        (rng.integers(0, 3, 40 + 1500 * (i == 0)) + 3 * (i % 2)).astype(SYMBOL_DTYPE)
        for i in range(30)
    ]
    sequences_df = make_df(
        spark, symbols=[sequence.tobytes() for sequence in sequences]
    )

    def fit_and_score(df, iterations):
        model = baum_welch(
            df, np.full(6, 1 / 6), states=2, iterations=iterations, seed=0
        )
        return model.log10_likelihood(
            np.concatenate(sequences), np.array(list(map(len, sequences)))
        ).sum()

    before, after_one, after_three = (
        fit_and_score(sequences_df.coalesce(1), iterations) for iterations in (0, 1, 3)
    )

    assert (
        before
        < after_one
        <= after_three
        == pytest.approx(-2700 * math.log10(3), rel=0.03)
    )
    assert fit_and_score(sequences_df.repartition(4), 3) == pytest.approx(after_three)


def test_word_order_affects_score_and_rare_word_join_matches_in_memory_lookup(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{rank}" for rank in range(30)] for topic in "ab"]
    train_df = make_documents_df(
        spark,
        [
            (i, " ".join(rng.choices(topics[i % 2], range(1, 31), k=60)))
            for i in range(40)
        ],
    )
    grouped = [*topics[0], *topics[1]]
    alternating = itertools.chain(*zip(*topics, strict=True))
    test_df = make_documents_df(
        spark,
        [(0, " ".join(grouped)), (1, " ".join(alternating)), (2, "A29 unseen a3")],
    )

    models = (
        fit_language_model(
            train_df, states=2, iterations=3, symbols=30, frequent_tokens=n
        )
        for n in (99, 40)
    )
    lookup_rows, join_rows = (
        sorted(
            rows(
                score_texts(test_df, model), "doc_id", "n_known", "base_score", "score"
            )
        )
        for model in models
    )

    assert_same_rows(join_rows, lookup_rows)
    assert (
        lookup_rows[0][2] == pytest.approx(lookup_rows[1][2])
        and lookup_rows[0][3] > lookup_rows[1][3] + 10
        and lookup_rows[2][1] == 3
    )


def test_single_state_word_and_end_token_probabilities_sum_to_one(spark):
    model = fit_language_model(
        make_documents_df(spark, [(1, "a a a b b c"), (2, "a d")]),
        states=1,
        iterations=1,
        symbols=1,
    )

    scored_df = score_texts(
        make_documents_df(spark, enumerate(["", "a", "b", "c", "d", "unseen"])), model
    )

    end_prob, *word_then_end_probs = (
        10**score for _, score in sorted(rows(scored_df, "doc_id", "score"))
    )
    assert end_prob + sum(word_then_end_probs) / end_prob == pytest.approx(1)


def test_edge_case_rows_are_scored_individually(odd_docs):
    scored_df = score_texts(odd_docs, fit_language_model(odd_docs, iterations=1))

    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    counts = Counter(token for _, tokens in tokenized_docs for token in tokens)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    log_probs = {
        token: math.log10((count + 0.1) / smoothed_total)
        for token, count in counts.items()
    }
    expected_rows = [
        (
            doc_id,
            len(tokens),
            len(tokens),
            math.fsum(map(log_probs.get, tokens)),
            True,
            "extra",
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows(
        rows(
            scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score < 0", "row"
        ),
        expected_rows,
    )


def test_handles_empty_training_or_scoring_input(spark, no_docs):
    model = fit_language_model(no_docs, iterations=1)

    scored_df = score_texts(make_documents_df(spark, [(1, "a b")]), model)
    assert_same_rows(
        rows(scored_df, "n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )
    assert rows(score_texts(no_docs, model)) == []
