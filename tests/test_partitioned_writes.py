"""Test that partitioned tables are written without sorting or shuffling full rows. All rows are synthetic."""

from concurrent.futures import ThreadPoolExecutor, wait

from tests import samples
from tests.support import (
    assert_same_rows,
    force_large_data_plans,
    rows,
    get_shuffle_partitionings,
)
from vitalake.session import partitioned_write
from vitalake.streaming import staging

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_ordered_write_waits_for_writes_using_concurrent_file_writers(spark):
    def run_ordered_write():
        with partitioned_write(spark, open_files=0):
            return spark.conf.get(MAX_WRITERS_CONF)

    with ThreadPoolExecutor(1) as pool, partitioned_write(spark, open_files=5):
        future = pool.submit(run_ordered_write)
        with partitioned_write(spark, open_files=5):
            assert not wait([future], timeout=0.2).done
        assert spark.conf.get(MAX_WRITERS_CONF) == "5"

    assert future.result() == "0" and spark.conf.get(MAX_WRITERS_CONF, None) is None


def test_deduplicates_within_and_across_batches_in_one_shuffle(spark, lake):
    stager = samples.make_stager(spark)
    staging.store_batch(lake, stager, samples.deaths(spark, {}), 0)
    deaths_df = samples.deaths(
        spark, {}, {"edadif": "1"}, {"edadif": "01"}, {"source_file": "other.csv"}
    )

    with force_large_data_plans(spark):
        large_plan_rows = rows(
            staging.get_new_deaths(stager.parse(deaths_df), lake[staging.TABLE]),
            "source_file",
            "edad",
        )

    assert_same_rows(large_plan_rows, [("file.csv", 1), ("other.csv", 70)])
    assert (
        len(
            get_shuffle_partitionings(
                staging.get_new_deaths(stager.parse(deaths_df), lake[staging.TABLE])
            )
        )
        == 1
    )
