"""Test the storage footprint of incremental appends. All death records are synthetic."""

from pathlib import Path

from tests import samples
from vitalake.ingest import incremental
from vitalake.operators.sizing import SMALL_TABLE_BYTES_KEY
from vitalake.session import overridden


def test_stored_row_is_smaller_than_hex_hash_and_large_append_is_idempotent(
    spark, lake
):
    def make_batch_df(start):
        return samples.deaths(
            spark, *({"caudef": str(i)} for i in range(start, start + 3000))
        ).coalesce(1)

    with overridden(spark, {SMALL_TABLE_BYTES_KEY: "20000"}):
        appended_counts = [
            incremental.append_new_rows(lake, make_batch_df(start), 2020)
            for start in (0, 2990, 2990)
        ]

    files = Path(lake.path(incremental.INCREMENTS_TABLE).removeprefix("file:")).rglob(
        "part-*.parquet"
    )
    assert appended_counts == [3000, 2990, 0]
    assert 0 < sum(file.stat().st_size for file in files) < 64 * sum(appended_counts)
