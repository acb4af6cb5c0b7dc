"""Tests for the streaming jobs, including restarts between file deliveries."""

import pytest

from tests import samples
from tests.support import assert_same_rows, rows
from vitalake.plans.rebuild import rebuild
from vitalake.sources.lake import Lake
from vitalake.staging.codebook import load_codebook
from vitalake.streaming import monthly, staging
from vitalake.streaming.inbox import Inbox


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one file of death records to the inbox and returns the inbox."""

    def write_inbox_file(*records) -> Inbox:
        samples.deaths(spark, *records).coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
        return Inbox(str(tmp_path), files_per_batch=1)

    return write_inbox_file


def test_deduplicates_across_batches_and_restarts(spark, lake, deliver):
    stager = samples.make_stager(spark)
    staging.start_registry_stage(
        lake, deliver({}, {}, {"edadif": "1"}), stager
    ).awaitTermination()
    deliver({"depocu": "Sololá"})
    inbox = deliver({"edadif": "1"}, {"source_file": "other.csv"}, {"anoocu": "1950"})
    staging.start_registry_stage(
        Lake(spark, lake.root, f"{lake.name}_cold"), inbox, stager
    ).awaitTermination()

    expected_rows = rows(stager.conform(spark.read.parquet(inbox.folder)))
    assert len(expected_rows) == 4
    assert_same_rows(rows(staging.read_streamed_registry(lake)), expected_rows)


def test_batch_replay_is_idempotent(spark, lake):
    stager = samples.make_stager(spark)
    first_df = samples.deaths(spark, {})
    second_df = samples.deaths(spark, {}, {"edadif": "1"})

    for batch_df, batch_id in (
        (first_df, 0),
        (first_df, 0),
        (second_df, 1),
        (second_df, 1),
    ):
        staging.store_batch(lake, stager, batch_df, batch_id)

    assert sorted(rows(lake[staging.TABLE], "batch", "edad")) == [(0, 70), (1, 1)]


def test_batch_lookup_prunes_by_source_file_and_rebuild_loads_streamed_rows(
    spark, lake
):
    staging.store_batch(
        lake,
        samples.make_stager(spark),
        samples.deaths(spark, {}, {"source_file": "other.csv"}),
        0,
    )

    staged_df = staging.read_previously_staged_deaths(
        lake, samples.deaths(spark, {}), 1
    )
    rebuild(lake, registry="stream")

    assert (
        rows(staged_df, "source_file") == [("file.csv",)]
        and len(staged_df.inputFiles()) == 1
    )
    assert rows(lake["warehouse.fact_registry"], "defuncion") == [(2,)]


def test_late_registrations_are_counted_in_month_of_death(spark, lake, deliver):
    def run_monthly_stream(*records):
        query = monthly.start_monthly_deaths(
            Lake(spark, lake.root, lake.name), deliver(*records), codebook
        )
        query.awaitTermination()
        assert (
            query.lastProgress.stateOperators[0].numShufflePartitions
            == monthly.STATE_PARTITIONS
        )
        return rows(lake[monthly.TABLE].drop("last_ingestion_ts"))

    codebook = load_codebook(samples.dictionary(spark))
    assert run_monthly_stream({}, {}) == [(2020, 8, "Sololá", 2, 0)]

    invalid_record = {"anoocu": "", "mesocu": "13", "depocu": "9"}
    assert_same_rows(
        run_monthly_stream({"anoreg": "2029"}, invalid_record),
        [(2020, 8, "Sololá", 3, 1), (-1, 0, "No aplica", 1, 0)],
    )
