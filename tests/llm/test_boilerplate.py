"""Tests for removing lines that occur frequently within a host. The pages are synthetic."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, make_df, rows
from vitalake.llm.boilerplate import remove_boilerplate
from vitalake.llm.queries import texts_without_boilerplate


def test_query_matches_reference_sql(spark, data_dir, expected):
    cleaned_df = texts_without_boilerplate(spark, data_dir)

    expected.check(cleaned_df, "texts_without_boilerplate")
    assert not cleaned_df.filter("n_removed_lines > 0").isEmpty()


@pytest.mark.usefixtures("either_plan")
def test_line_frequency_is_computed_per_host(spark):
    pages = [
        ("shop", "Menu\none\n\n Menu\t\r\nhalf", "one\n\nhalf", 2),
        ("shop", "two\n\nhalf\nMenu", "two\n\nhalf", 1),
        ("shop", "Menu", "", 1),
        ("shop", "echo\n\necho\necho\n", "echo\n\necho\necho\n", 0),
        *(("blog", text, text, 0) for text in ("Menu", "Menu", "a", "b", None)),
        ("tiny", "Menu", "Menu", 0),
        (None, "Legal\nx", "x", 1),
        (None, "y\nLegal", "y", 1),
    ]
    hosts, texts, cleaned_texts, removed_counts = zip(*pages, strict=True)
    pages_df = make_df(spark, doc_id=range(len(pages)), host=hosts, text=texts)

    result = remove_boilerplate(pages_df, max_ratio=0.5, min_pages=2)

    expected_rows = zip(range(len(pages)), cleaned_texts, removed_counts, strict=True)
    assert_same_rows(rows(result, "doc_id", "text", "n_removed_lines"), expected_rows)


def test_long_pages_with_heavy_boilerplate_can_be_filtered(spark):
    texts = [
        "\n".join(f"shared {i}\nown {i} {page}" for i in range(30_000))
        for page in range(3)
    ]

    result = remove_boilerplate(make_df(spark, host=["a"] * 3, text=texts)).filter(
        "n_removed_lines > 0"
    )

    assert (
        rows(result, "n_lines", "n_removed_lines", "contains(text, 'shared')")
        == [(60_000, 30_000, False)] * 3
    )


def test_edge_case_rows_are_preserved_and_duplicates_count_as_pages(odd_docs, no_docs):
    result = remove_boilerplate(odd_docs, "source", min_pages=2)

    expected_rows = [
        (doc_id, "" if doc_id == 6 else text, "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(rows(result, "doc_id", "text", "cut"), expected_rows)
    assert result.columns == [*odd_docs.columns, "n_lines", "n_removed_lines"]
    assert rows(remove_boilerplate(no_docs, "source")) == []
