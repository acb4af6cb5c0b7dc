"""Tests for the shared DataFrame helpers, including their handling of skewed keys."""

import re

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, make_df, force_large_data_plans, rows
from vitalake.llm.frames import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    annotate,
    join_intervals,
    join_salted,
    with_exclusive_cumsum,
)
from vitalake.llm.queries import (
    document_languages,
    document_quality,
    texts_without_boilerplate,
)
from vitalake.operators.sizing import materialize
from vitalake.session import overridden


def max_partition_rows(df):
    return max(
        count
        for _, count in rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )


def test_salted_join_keeps_all_rows_and_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    key_counts_df = materialize(df.groupBy("key").count())

    with force_large_data_plans(spark), overridden(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_salted(
            df, key_counts_df, "key", rows_per_key="count", spread="id"
        )

        assert_same_rows(
            rows(joined_df, "id", "count"),
            [(i, 20_000 if i % 3 else 1) for i in range(30_000)],
        )
        assert max_partition_rows(joined_df) < 7000


def test_exclusive_cumsum_carries_across_chunks(spark):
    df = spark.range(500).selectExpr("id", "int(id % 5 = 0) AS key")

    result = with_exclusive_cumsum(
        df, "before", "id", within="key", chunk="id DIV 37", order="id"
    )

    expected_rows = [
        (i, sum(j for j in range(i) if bool(j % 5) == bool(i % 5))) for i in range(500)
    ]
    assert_same_rows(rows(result, "id", "before"), expected_rows)


def test_interval_join_matches_points_across_bins(spark):
    intervals_df = make_df(
        spark, name="abcd", low=[0, 1, 1, 9000], high=[1, 1, 8192, 9001]
    )
    points_df = make_df(spark, at=[0, 1, 4096, 8191, 8192, 9000])
    expected_rows = [(0, "a"), (1, "c"), (4096, "c"), (8191, "c"), (9000, "d")]
    assert_same_rows(rows(join_intervals(points_df, intervals_df, "at")), expected_rows)


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_arrow_batch_size_uses_small_default_or_session_override(spark, chosen):
    text_bytes = 100_000
    docs = spark.range(0, 150, 1, 1).selectExpr(f"lpad(id, {text_bytes}, 'x') AS text")

    with overridden(spark, {ARROW_BATCH_BYTES_CONF: str(chosen or 1)}):
        if chosen is None:
            spark.conf.unset(ARROW_BATCH_BYTES_CONF)
        batch_sizes_df = annotate(
            docs,
            lambda texts: {"n": [len(texts)] * len(texts)},
            pa.schema({"n": pa.int64()}),
            1 << 30,
        )
        ((total_rows, max_batch_rows),) = rows(batch_sizes_df, "count(*)", "max(n)")

    assert total_rows == 150 and max_batch_rows == pytest.approx(
        (chosen or ARROW_BATCH_BYTES) / text_bytes, abs=1
    )


def test_filter_on_cleaned_text_does_not_reevaluate_line_search(
    spark, data_dir, capsys
):
    texts_without_boilerplate(spark, data_dir).filter(
        "n_removed_lines = 0 OR text <> ''"
    ).explain("formatted")
    assert capsys.readouterr().out.count("LOG2(") == 1


def test_model_and_lookup_plans_have_no_shuffle_and_at_most_one_python_udf(
    spark, data_dir, capsys
):
    for query, expected_udf_count in (
        (document_quality, 1),
        (document_languages, 1),
        (texts_without_boilerplate, 0),
    ):
        query(spark, data_dir).explain("formatted")
        plan_nodes = re.findall(
            r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE
        )
        assert (
            "Exchange" not in plan_nodes
            and plan_nodes.count("ArrowEvalPython") == expected_udf_count
        )
