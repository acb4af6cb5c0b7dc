"""Test the source-independent operators with both small-data and large-data plans."""

import random
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, make_df, rows
from vitalake.operators.ordering import assign_surrogate_key, forward_fill
from vitalake.operators.privacy import flag_small_cells
from vitalake.operators.ranking import top_k, top_k_per_group
from vitalake.operators.records import deduplicate_by_key
from vitalake.operators.relational import union_by_name, with_columns, union_sources
from vitalake.operators.schema import (
    Schema,
    check_schema,
    conform_columns,
    sanitize_column_names,
)
from vitalake.operators.sizing import (
    SMALL_TABLE_BYTES_KEY,
    is_small,
    materialize,
    materialize_if_large,
)
from vitalake.session import (
    CHECKPOINT_DIR_KEY,
    map_concurrently,
    overridden,
    configure_session,
    new_scratch_path,
)


@pytest.mark.usefixtures("either_plan")
def test_forward_fill_matches_sequential_reference(spark):
    rng = random.Random(2)
    records = [
        (group, position, f"v{position}" if rng.random() < 0.04 else None)
        for group, size in {"hot": 400, "short": 3, "other": 60}.items()
        for position in sorted(rng.sample(range(1000), size))
    ]
    last_values, expected = {}, []
    for group, position, value in records:
        last_values[group] = value or last_values.get(group)
        expected.append((group, position, last_values[group]))
    rng.shuffle(records)
    groups, positions, values = zip(*records, strict=True)

    input_df = make_df(spark, book=groups, line=positions, value=values)
    assert_same_rows(
        rows(
            forward_fill(input_df, "value", within="book", order="line", chunk_rows=7)
        ),
        expected,
    )


@pytest.mark.usefixtures("either_plan")
def test_surrogate_keys_are_dense_and_follow_code_point_order(spark):
    natural_keys = [
        (name, number) for name in ("b", "Á", "B", "a", "") for number in range(40)
    ]
    names, numbers = zip(*natural_keys, strict=True)

    keyed_df = assign_surrogate_key(
        make_df(spark, name=names, number=numbers), "id", ["name", "number"]
    )

    assert_same_rows(
        rows(keyed_df),
        [(*natural_key, i) for i, natural_key in enumerate(sorted(natural_keys), 1)],
    )


def test_deduplicate_by_key_sorts_nulls_last_and_groups_null_keys(spark):
    df = make_df(spark, key=["a", "a", "a", None, None], value=[None, 2, 1, None, 5])
    assert_same_rows(
        rows(deduplicate_by_key(df, ["key"], ["value"])), [("a", 1), (None, 5)]
    )


def test_rankings_break_ties_by_name(spark):
    totals_df = make_df(
        spark, land=["x", "x", "x", "y"], item=["c", "b", "a", "d"], n=[5, 5, 1, 2]
    )
    assert_same_rows(
        rows(top_k(totals_df, "item", "n", 2), "item", "posicion"), [("b", 1), ("c", 2)]
    )
    assert_same_rows(
        rows(top_k_per_group(totals_df, "land", "item", "n", 1), "item"),
        [("b",), ("d",)],
    )


def test_small_cells_are_flagged_and_optionally_suppressed(spark):
    counts_df = make_df(spark, n=[0, 4, 5, None])
    assert rows(flag_small_cells(counts_df, "n")) == [
        (0, True),
        (4, True),
        (5, False),
        (None, False),
    ]
    assert rows(flag_small_cells(counts_df, "n", blank=True)) == [
        (None, True),
        (None, True),
        (5, False),
        (None, False),
    ]


def test_with_columns_evaluates_against_input_and_preserves_column_order(spark):
    swapped_df = with_columns(make_df(spark, a=[1], b=[2]), c="a + b", b="a", a="b")
    assert (swapped_df.columns, rows(swapped_df)) == (["a", "b", "c"], [(2, 1, 3)])


def test_union_skips_missing_sources_and_fills_missing_columns_with_null(spark):
    empty_df = union_by_name(spark, Schema(c="date"))
    union_df = union_sources(
        [make_df(spark, a=[1]), None, make_df(spark, b=["x"]), empty_df]
    )
    assert rows(union_df) == [(1, None, None), (None, "x", None)]


def test_check_schema_reports_each_kind_of_mismatch(spark):
    schema = Schema(a="bigint", b="string", c="int")
    report = check_schema(make_df(spark, b=[1], a=[1], d=[1]), schema)
    assert (report.missing, report.mistyped, report.extra, report.in_order) == (
        ("c",),
        ("b",),
        ("d",),
        False,
    )

    partial_report = check_schema(make_df(spark, b=["x"], a=[1]), schema)
    assert partial_report.passed(strict=False) and not partial_report.passed()


def test_conform_columns_keeps_first_column_on_name_collision(spark):
    schema = Schema(rate="double", anio="bigint")
    conformed_df = conform_columns(
        make_df(spark, Year=[1], anio=[2]), schema, {"Year": "anio"}
    )
    assert (conformed_df.dtypes, rows(conformed_df)) == (
        [("rate", "double"), ("anio", "bigint")],
        [(None, 1)],
    )


def test_sanitized_column_names_are_unique_ascii_identifiers():
    headers = ["Año ocu", "año-ocu", "", "85 y más"]
    assert sanitize_column_names(headers) == [
        "ano_ocu",
        "ano_ocu_1",
        "column_2",
        "column_85_y_mas",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(make_df(spark, a=[1])).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_is_small_does_not_underestimate_large_column_of_wide_table(spark):
    empty_columns = [f"'' AS c{i}" for i in range(40)]
    wide_df = materialize(
        spark.range(0, 5000, 1, 1).selectExpr(
            "sha2(string(id), 256) AS hash", *empty_columns
        )
    )

    with overridden(spark, {SMALL_TABLE_BYTES_KEY: "100000"}):
        assert not is_small(wide_df.select("hash"))
        assert is_small(materialize_if_large(wide_df.select("c0").distinct()))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_configure_session_preserves_existing_settings(spark):
    with overridden(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        assert (
            configure_session(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"
        )


def test_map_concurrently_keys_results_by_item_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1]) == {
        3: 3,
        1: 1,
    }
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
