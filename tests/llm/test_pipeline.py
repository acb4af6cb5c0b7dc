"""Tests for the five corpus pipeline stages, each checked against its own input. All documents are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, make_df, rows
from vitalake.operators.sizing import materialize
from vitalake.session import CHECKPOINT_DIR_KEY

FOOTER = "Subscribe to our newsletter"
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 100) for doc_id in range(40)}
DIRTY_TEXTS = {
    **{
        doc_id: f"{text}\n{FOOTER}" if doc_id % 4 < 2 else text
        for doc_id, text in CLEAN_TEXTS.items()
    },
    **{
        doc_id: generate_text(doc_id, 100).replace(" ", "### ")
        for doc_id in range(40, 50)
    },
    50: "too short",
    51: CLEAN_TEXTS[2],
    52: f"{CLEAN_TEXTS[3]} more",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text, "en", "ab"[doc_id % 2])
            for doc_id, text in DIRTY_TEXTS.items()
        ],
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{root}/documents.parquet"
    )
    labelled_ids = range(25, 47)
    make_df(
        spark,
        doc_id=labelled_ids,
        quality=[int(doc_id < 40) for doc_id in labelled_ids],
    ).write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_each_stage_consumes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs, corpus):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(rows(docs, "doc_id", "text", "n_chars"))
            return stage(session, docs, corpus)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))

    packed = rows(corpus_pipeline.run(spark, folder), "doc_id", "copy")

    _, filtered, stripped, deduplicated, mixed = stage_inputs
    assert (
        sorted(row[0] for row in filtered)
        == sorted(row[0] for row in stripped)
        == [*CLEAN_TEXTS, 51, 52]
    )
    assert_same_rows(
        deduplicated,
        [(doc_id, text, len(text)) for doc_id, text in CLEAN_TEXTS.items()],
    )
    assert Counter(row[0] for row in mixed) == {
        doc_id: 2 - doc_id % 2 for doc_id in CLEAN_TEXTS
    } and set(mixed) == set(deduplicated)
    assert_same_rows(
        packed,
        [(doc_id, copy) for doc_id in CLEAN_TEXTS for copy in range(2 - doc_id % 2)],
    )
    assert len(set(checkpoint_dir.glob("*/*")) - checkpoints_before) == 1


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [5, 6, 6, 7, None]),
        ("line_dedup", [row[0] for row in EDGE_CASE_ROWS]),
        ("near_dedup", [1, 2, 3, 4, 5, 6, None, -8]),
    ],
)
def test_cleaning_stages_handle_edge_case_rows(spark, folder, odd_docs, name, ids):
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder))

    rows_by_id = {row[0]: row for row in rows(odd_docs)}
    assert result_df.columns == odd_docs.columns
    assert_same_rows(rows(result_df), map(rows_by_id.get, ids))


def test_mixing_and_packing_handle_edge_case_rows(spark, folder, odd_docs):
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, odd_docs, folder))

    packed_df = corpus_pipeline.pack_sequences(spark, mixed_df, folder)

    assert set(rows(mixed_df)) == {
        row for row in rows(odd_docs) if row[0] not in (1, 2, 3)
    }
    assert_same_rows(
        rows(packed_df.filter("start = 0"), "doc_id"), rows(mixed_df, "doc_id")
    )


def test_strip_boilerplate_drops_boilerplate_only_documents(spark, folder):
    docs_df = make_documents_df(
        spark, enumerate([f"{FOOTER}\n \n", f"a\n{FOOTER}", f"{FOOTER}\nb"])
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, folder)
    assert sorted(rows(stripped_df, "doc_id", "text")) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_empty_input(spark, folder, no_docs, name):
    assert rows(dict(corpus_pipeline.STAGES)[name](spark, no_docs, folder)) == []
