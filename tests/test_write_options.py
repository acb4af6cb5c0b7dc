"""Tests for format-specific table write options."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, make_df, rows
from vitalake.sources.editions import replace_table


def test_orc_strings_use_hash_dictionary_encoding_and_round_trip(spark, tmp_path):
    df = make_df(spark, text=["b", "a", None, "", "b"] * 20)
    table_path = str(tmp_path / "table")

    with patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as mock_save:
        replace_table(df, table_path, "orc")

    assert mock_save.call_args.kwargs["orc.dictionary.implementation"] == "hash"
    assert_same_rows(rows(spark.read.orc(table_path)), rows(df))


def test_parquet_dictionary_encodes_repeated_hashes(spark, tmp_path):
    hashes_df = spark.range(0, 400_000, 1, 1).selectExpr(
        "sha2(string(pmod(hash(id), 40000)), 256) AS record_hash"
    )

    replace_table(hashes_df, str(tmp_path / "table"))

    assert (
        sum(file.stat().st_size for file in (tmp_path / "table").glob("*.parquet"))
        < 40_000 * 64
    )
