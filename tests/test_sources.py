"""Test the data sources: the lake, text files and databases."""

import logging
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_df, rows
from vitalake.operators.schema import Schema
from vitalake.operators.sizing import materialize
from vitalake.session import run_concurrently
from vitalake.sources.lake import Lake, MissingTableError, lake_job
from vitalake.sources.raw import RawTables


def make_failing_df(spark):
    """Build a DataFrame that raises an error when its last row is evaluated."""
    return spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS a")


def test_replace_overwrites_rows_and_schema_and_updates_catalog(spark, lake):
    lake.replace("stage.t", make_df(spark, a=[1, 2]))
    lake.replace("stage.t", make_df(spark, b=["x"]))
    lake.append("stage.t", make_df(spark, b=["y"]))

    assert_same_rows(rows(lake["stage.t"]), [("x",), ("y",)])
    assert_same_rows(rows(spark.table(f"{lake.name}_stage.t"), "b"), [("x",), ("y",)])


def test_lake_can_be_reopened_from_root_path(spark, lake):
    lake.replace("stage.t", make_df(spark, a=[1], part=["p"]), partition_by=["part"])

    reopened_lake = Lake(spark, lake.root, f"{lake.name}_again")

    assert (
        rows(reopened_lake["stage.t"])
        == rows(spark.table(reopened_lake.publish("stage.t")))
        == [(1, "p")]
    )
    assert reopened_lake.get("stage.other") is None


def test_failed_write_leaves_no_partial_table(spark, lake):
    with pytest.raises(Exception, match="broken"):
        lake.replace("stage.t", make_failing_df(spark))
    with pytest.raises(MissingTableError):
        lake["stage.t"]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_failed_replace_preserves_previous_table(spark, lake, file_format):
    lake = Lake(spark, lake.root, lake.name, file_format)
    lake.replace("stage.t", make_df(spark, old=[1, 2]))

    with pytest.raises(Exception, match="broken"):
        lake.replace("stage.t", make_failing_df(spark))

    dfs = (
        lake["stage.t"],
        spark.table(f"{lake.name}_stage.t"),
        spark.read.load(lake.path("stage.t"), file_format),
    )
    assert [sorted(rows(df, "old")) for df in dfs] == [[(1,), (2,)]] * 3
    assert lake.edition("stage.t").row_count == 2


def test_replace_retains_previous_version_and_empty_table_is_readable(spark, lake):
    df = make_df(spark, a=[1], part=["p"])
    lake.replace("stage.t", df, partition_by=["part"])

    lake.replace("stage.t", lake["stage.t"].filter("a > 1"), partition_by=["part"])

    (retired_path,) = Path(lake.root.removeprefix("file:")).glob("stage/_retired/*")
    assert rows(spark.read.parquet(str(retired_path))) == [(1, "p")]
    assert rows(Lake(spark, lake.root)["stage.t"], "a", "part") == []


def test_incremental_writes_preserve_existing_rows_without_success_marker(spark, lake):
    writer = spark.range(100).selectExpr("id", "0 AS part").write.partitionBy("part")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        lake.path("raw.t")
    )

    lake.append("raw.t", spark.range(1).selectExpr("id", "0 AS part"), ["part"])
    assert lake["raw.t"].count() == 101
    lake.replace_partitions(
        "raw.t", spark.range(1).selectExpr("id", "1 AS part"), ["part"]
    )
    assert spark.table(lake.publish("raw.t")).count() == 102


def test_job_cleans_up_only_its_own_scratch_tables(spark, lake):
    @lake_job
    def job(target_lake):
        (scratch_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        return target_lake.replace("stage.t", scratch_df), scratch_df.inputFiles()

    preexisting_df = materialize(spark.range(3))
    stored_df, scratch_files = job(lake)

    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
    assert (stored_df.count(), preexisting_df.count()) == (2, 3)


def test_schema_mismatch_is_logged_and_does_not_block_write(spark, lake, caplog):
    with caplog.at_level(logging.WARNING):
        stored_df = lake.replace(
            "stage.t", make_df(spark, a=[1]), declared=Schema(b="int")
        )
    assert "missing=('b',)" in caplog.text and rows(stored_df) == [(1,)]


def test_exports_preserve_quotes_commas_and_whitespace(spark, lake):
    lake.replace("reports.t", make_df(spark, a=[' say "no", twice ']))
    export_dirs = lake.export("reports.t", ["csv", "parquet"])

    csv_df = spark.read.csv(export_dirs["csv"], header=True, escape='"')
    assert (
        rows(csv_df)
        == rows(spark.read.parquet(export_dirs["parquet"]))
        == rows(lake["reports.t"])
    )


def test_dictionary_is_the_only_optional_raw_table(spark, tmp_path):
    raw = RawTables(spark, tmp_path)
    assert raw["dictionary_lines"].isEmpty()
    with pytest.raises(FileNotFoundError, match="registry_deaths"):
        raw["registry_deaths"]
