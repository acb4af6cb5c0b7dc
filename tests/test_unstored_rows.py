"""Tests that an incremental load is compared with stored rows by record hash only."""

import pytest

from tests.support import assert_same_rows, rows, get_shuffle_partitionings
from vitalake.ingest.incremental import filter_new_rows
from vitalake.operators.sizing import SMALL_TABLE_BYTES_KEY
from vitalake.session import overridden

STORED_ROW_COUNT = 1000


@pytest.mark.parametrize(
    ("new", "shuffles_rows"),
    [(0, False), (3, False), (500, True), (997, False), (1000, False)],
)
def test_shuffles_full_rows_only_when_many_are_new_and_many_already_stored(
    spark, new, shuffles_rows
):
    def make_hashed_df(start_id):
        return spark.range(start_id, start_id + STORED_ROW_COUNT, 1, 1).selectExpr(
            "id", "sha2(string(id), 256) AS record_hash"
        )

    with overridden(
        spark,
        {SMALL_TABLE_BYTES_KEY: "4000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        new_rows_df = filter_new_rows(
            make_hashed_df(new).union(make_hashed_df(new)), make_hashed_df(0)
        )

        assert_same_rows(
            rows(new_rows_df, "id"),
            [*zip(range(STORED_ROW_COUNT, STORED_ROW_COUNT + new))] * 2,
        )
        assert (
            any(
                "record_hash" in partitioning
                for partitioning in get_shuffle_partitionings(new_rows_df)
            )
            == shuffles_rows
        )
