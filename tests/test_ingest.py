"""Tests for source file ingestion. All files and their data errors are synthetic."""

import logging

import pytest

from tests import samples
from tests.support import assert_same_rows, rows, write_files
from vitalake.ingest import incremental
from vitalake.ingest.revisions import reload_revised_files, store_by_file
from vitalake.plans.direct_load import load_exports_to_stage
from vitalake.plans.rebuild import snapshot_published_counts, rebuild, update_warehouse
from vitalake.sources.lake import Lake
from vitalake.staging.dictionaries import parse_block_dictionary
from vitalake.staging.jobs import stage_all

POPULATION_HEADER = "Year,Age group code,Age group,Sex,Population"


def test_direct_load_deduplicates_keys_across_files(lake, tmp_path):
    files = {
        "population/a.csv": f"{POPULATION_HEADER}\n2020,Age00,[0],Male,30,\n2020,Age00_04,[0-4],Male,99,\n",
        "population/a_rev.csv": f"{POPULATION_HEADER}\n2020,age00,[0],Males,20,\n",
        "indicators/a.csv": "Indicator Code,Indicator Name,Year\nC1,Injuries,2020,All,Age_all,[All],4,\n",
    }
    expected_rows = [
        ("deaths_by_age_group", "GTM", 2020, 1, 1, 4.0),
        ("population_distribution", "GTM", 2020, 1, 0, 20.0),
    ]
    assert_same_rows(
        rows(load_exports_to_stage(lake, write_files(tmp_path, files))), expected_rows
    )


@pytest.mark.usefixtures("either_plan")
def test_incremental_load_appends_only_new_rows(spark, lake):
    original = {"source_file": "lot_1/d.csv"}
    resent = {"source_file": "lot_2/d.csv"}
    first_df = samples.deaths(spark, original, original)
    second_df = samples.deaths(
        spark,
        resent,
        resent | {"sexo": "1 "},
        resent | {"ocur": ""},
        {"source_file": "e.csv"},
    )

    appended_counts = [
        incremental.append_new_rows(lake, batch_df, 2020 + i)
        for i, batch_df in enumerate([first_df, second_df, second_df])
    ]

    assert appended_counts == [2, 3, 0]
    assert (
        sorted(rows(lake[incremental.INCREMENTS_TABLE], "load_year"))
        == [(2020,)] * 2 + [(2021,)] * 3
    )


def test_incremental_load_reads_only_partitions_with_matching_file_names(spark, lake):
    batch_df = samples.deaths(
        spark, {"source_file": "1/a.csv"}, {"source_file": "1/b.csv"}
    )
    incremental.append_new_rows(lake, batch_df, 2020)

    matching_df = incremental.read_matching_partitions(
        lake, samples.deaths(spark, {"source_file": "2/a.csv"})
    )

    assert (
        rows(matching_df, "source_file") == [("1/a.csv",)]
        and len(matching_df.inputFiles()) == 1
    )


def test_update_warehouse_loads_appended_deaths_and_restages_only_affected_files(
    spark, lake
):
    def get_unchanged_rows():
        return rows(
            lake["stage.registry"].filter("source_file = 'old.csv'"),
            "id",
            "_metadata.file_name",
        )

    samples.write_lookups(lake)
    incremental.append_new_rows(
        lake, samples.deaths(spark, {}, {"source_file": "old.csv"}), 2020
    )
    rebuild(lake, registry="increments")
    rows_before = get_unchanged_rows()
    next_batch_df = samples.deaths(
        spark, {}, {"sexo": "Hombre"}, {"depocu": "2", "caudef": "A000"}
    )
    incremental.append_new_rows(lake, next_batch_df, 2021)

    update_warehouse(Lake(spark, lake.root, lake.name))

    assert sorted(rows(snapshot_published_counts(lake))) == [
        (2020, "Izabal", "A000", 1),
        (2020, "Sololá", "I219", 2),
    ]
    assert (
        get_unchanged_rows() == rows_before
        and incremental.stage_new_loads(lake, samples.make_stager(spark)) == 0
    )


def test_reload_overwrites_only_revised_files(spark, lake):
    def make_deaths_df(**ages_by_file):
        records = [
            {"source_file": file, "edadif": age}
            for file, ages in ages_by_file.items()
            for age in ages
        ]
        return samples.deaths(spark, *records)

    def get_unchanged_rows():
        return rows(
            lake["stage.registry"].filter("source_file = 'kept'"),
            "id",
            "_metadata.file_name",
        )

    stager = samples.make_stager(spark)
    samples.write_lookups(lake)
    store_by_file(lake, make_deaths_df(kept="1", revised="234"))
    stage_all(lake, lake.raw)
    rows_before = get_unchanged_rows()

    first_audit = rows(
        reload_revised_files(lake, make_deaths_df(revised="55", added="6"), stager)
    )
    second_audit = rows(
        reload_revised_files(lake, make_deaths_df(revised="55", added="6"), stager)
    )

    unchanged_entry = ("kept", "kept", 1, 1, 1, 1)
    assert_same_rows(
        first_audit,
        [
            unchanged_entry,
            ("revised", "replaced", 3, 2, 1, 1),
            ("added", "added", 0, 1, 1, 1),
        ],
    )
    assert_same_rows(
        second_audit,
        [
            unchanged_entry,
            ("revised", "replaced", 2, 2, 1, 1),
            ("added", "replaced", 1, 1, 1, 1),
        ],
    )
    assert_same_rows(rows(lake["audit.revised_files"]), second_audit)
    assert get_unchanged_rows() == rows_before
    ages, ids = zip(*rows(lake["stage.registry"], "edad", "id"), strict=True)
    assert sorted(ages) == [1, 5, 6] and len(set(ids)) == 3


def test_reload_rejects_raw_table_not_partitioned_by_file(spark, lake):
    lake.replace("raw.registry_deaths", samples.deaths(spark, {}))
    with pytest.raises(ValueError, match="not partitioned by file"):
        reload_revised_files(
            lake, samples.deaths(spark, {}), samples.make_stager(spark)
        )
