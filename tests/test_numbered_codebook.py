"""Test that labels are encoded as integers for the shuffle. All death records and dictionaries are synthetic."""

import random

import pytest

from tests import samples
from tests.support import (
    BOM,
    NBSP,
    assert_same_rows,
    make_raw_df,
    rows,
    get_shuffle_partitionings,
)
from vitalake.staging.codebook import CODED_COLUMNS, load_codebook
from vitalake.staging.registry import RegistryStager, parse_deaths


def test_only_values_missing_from_codebook_are_shuffled_as_strings(spark):
    overrides = [{}, {"depocu": f" Izabal{NBSP}"}, {"depocu": "Petén ", "sexo": "a\tb"}]
    deaths_df = samples.deaths(
        spark, *({"mesocu": None} | override for override in overrides)
    )
    parsed_df = parse_deaths(
        deaths_df, load_codebook(samples.dictionary(spark)).compact()
    )

    assert rows(parsed_df, "codes") == [("",), ("",), ("Petén\na b",)]
    assert any(
        "numbers_0#" in partitioning
        for partitioning in get_shuffle_partitionings(
            samples.make_stager(spark).conform(deaths_df)
        )
    )


@pytest.mark.parametrize("plain_labels", [1, 60])
def test_integer_and_string_encodings_agree_on_dictionary_edge_cases(
    spark, plain_labels
):
    entries = {
        "1": "Sur",
        "2": "Sur",
        "3": "1",
        "4": "two\nlines",
        "5": "Ignorado",
        "6": "Febrero",
    }
    entries |= {"Desconocido": "Norte", "a  b": "x"} | {
        f"z{n}": f"label {n}" for n in range(plain_labels)
    }
    lines = [
        (coded_column.block, *entry)
        for coded_column in CODED_COLUMNS.values()
        for entry in entries.items()
    ]
    values = [
        *entries,
        *entries.values(),
        *[f"{BOM}2\t", f"Sur{NBSP}", " ñu ", "02", "ENERO", "", " ", None] * 3,
    ]
    choose = random.Random(1).choice
    records = [
        {column: choose(values) for column in CODED_COLUMNS}
        | {"diaocu": choose(["1", "28", "29", "31", None])}
        for _ in range(300)
    ]
    stager = RegistryStager(
        samples.dictionary(spark, lines),
        make_raw_df(spark, "cause_groups", *samples.GROUPS),
    )
    deaths_df = samples.deaths(
        spark, *records, *records[:50], *({"ocur": value} for value in values)
    )

    assert_same_rows(
        rows(stager.conform(deaths_df)),
        set(rows(stager.conform(deaths_df, deduplicate=False))),
    )


def test_month_end_days_are_validated_against_calendar(spark):
    deaths_df = samples.deaths(
        spark, *({"mesocu": "2", "diaocu": day} for day in ("28", "29", "30", None))
    )
    dates = rows(
        samples.make_stager(spark).conform(deaths_df),
        "dia_ocurrencia",
        "string(fecha_ocurrencia)",
    )
    assert dict(dates) == {28: "2020-02-28", 29: "2020-02-29", 30: None, None: None}
