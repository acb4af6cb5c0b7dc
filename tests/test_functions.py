"""Tests for the row-level SQL expression helpers. All malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest

from tests.support import BOM, NBSP, make_df, rows
from vitalake.functions import causes, dates, demography, numbers, sql, text
from vitalake.session import overridden
from vitalake.vocabulary import AGE_BANDS


@pytest.fixture
def check(spark):
    """Return a function that asserts an expression's result for each value of ``x``, with ANSI mode on and off."""

    def assert_expression(expression: str, cases: dict) -> None:
        for ansi_enabled in ("true", "false"):
            with overridden(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
                results = [
                    result for (result,) in rows(make_df(spark, x=cases), expression)
                ]
            assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_literals_round_trip_special_characters(spark):
    special_strings = [
        "it's",
        "a\\b",
        "\\%_",
        "${env:HOME}",
        "line\nbreak\r",
        '"',
        "--",
        "/*",
        "\0",
        "😀",
        "",
    ]
    assert rows(spark.range(1), f"array({sql.literals(special_strings)})") == [
        (special_strings,)
    ]


def test_bucketed_map_lookup_finds_every_key_in_large_mapping(check):
    mapping = {f"código {n}": f"label,:{n}" for n in range(500)} | {
        "": "blank",
        "gone": "",
        chr(0xE000): "'",
    }
    check(sql.bucketed_map_lookup("x", mapping), mapping | {"absent": None, None: None})
    check(sql.bucketed_map_lookup("x", {}), {"": None, "a": None})


def test_normalize_whitespace_matches_squeeze_for_all_whitespace_types(check):
    cases = {
        f" a{space}b{space}": "a b"
        for space in ("  ", "\t", "\n", "\v", "\f", "\r", NBSP, BOM)
    }
    check(text.squeeze("x"), cases)
    check(
        text.normalize_whitespace("x"),
        cases | {" a b ": "a b", f" {BOM}": None, "": None, None: None},
    )
    assert text.is_squeezed("a b") and not any(map(text.is_squeezed, cases))


def test_slug_and_fold_accents(check):
    cases = {
        " Ill-defined  diseases!": "ill_defined_diseases",
        "Añoocu": "a_oocu",
        "¿?": "",
    }
    check(text.slug("x"), cases)
    assert {name: text.slugify_constant(name) for name in cases} == cases
    check(text.fold_accents("x"), {"Álamo Peñón güe": "Alamo Peñon güe"})


def test_integer_parsing_is_strict(check):
    valid = {" 45 ": 45, "+7": 7, "-3": -3, "007": 7}
    invalid = dict.fromkeys(
        ["45.0", "\t45", "45\n", "4 5", "", "٤", "99999999999", "1e2", None]
    )
    check(numbers.whole_number("x"), valid | invalid)
    check(
        numbers.parse_bounded_int("x", 1, 31),
        {"0": None, "1": 1, "31": 31, "32": None} | invalid,
    )


def test_number_parsing_accepts_only_finite_decimals(check):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "2.": 2.0, "1E3": 1000.0, "1e308": 1e308}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "-1e999", "1d", "0x1p3", "-", ".", "1,5", None]
    )
    check(numbers.number("x"), valid | invalid)


def test_range_check_rejects_nan_and_infinity(check):
    check(
        numbers.null_if_out_of_range("double(x)"),
        {"0": 0.0, "-0.1": None, "NaN": None, "Infinity": None},
    )


def test_rounding_and_truncation(check):
    check(
        numbers.round_half_even("x"),
        {0.5: 0.0, 1.5: 2.0, 2.5000000001: 2.0, 2.50001: 3.0},
    )
    check(numbers.round_half_even("x", 1), {0.15: 0.2, 0.25: 0.2, 0.35: 0.4})
    check(
        numbers.truncate_to_bigint("x"),
        {0.7 + 0.2 + 0.1: 1, 2.9999999995: 2, 1.9: 1, -1.9: -1, 0.0: 0, 1e30: None},
    )


def test_month_number_parses_names_and_digits(check):
    valid = {"Agosto": 8, "AGOSTO": 8, "08": 8, "8": 8, "12": 12}
    check(
        dates.month_number("x"),
        valid | dict.fromkeys(["0", "13", "008", "Setiembre", "", None]),
    )


def test_invalid_dates_are_null(check):
    check(
        dates.date_from_parts("2020", "2", "x"),
        {29: date(2020, 2, 29), 30: None, 0: None, None: None},
    )
    check(dates.month_start("2020", "x"), {0: None, 1: date(2020, 1, 1)})
    check(dates.year_start("x"), {-1: None, 1900: date(1900, 1, 1)})
    check(dates.is_pre_covid("x"), {2019: True, 2020: False, -1: False, None: False})


def test_parse_export_timestamp(check):
    valid = {
        "3/9/2025 4:05:06 PM": datetime(2025, 3, 9, 16, 5, 6),
        "03/09/2025 12:00:00 am": datetime(2025, 3, 9),
        "3/9/2025 12:00:00 Pm": datetime(2025, 3, 9, 12),
    }
    invalid = [
        "2/30/2025 1:00:00 AM",
        "13/1/2025 1:00:00 AM",
        "3/9/2025 0:05:06 PM",
        "3/9/2025 1:00:60 AM",
    ]
    check(
        dates.parse_export_timestamp("x"),
        valid | dict.fromkeys([*invalid, "2025-03-09", None]),
    )


def test_year_from_file_name(check):
    cases = {"a/t_2019_csv.csv": 2019, "2018/t_csv.csv": None, "t_2019_csvXcsv": None}
    check(dates.year_from_file_name("x", "_csv.csv"), cases)


def test_age_band_maps_each_age_to_its_band(check):
    known_bands = [band for band in AGE_BANDS if band.id < 98]
    cases = {
        age: max(band.id for band in known_bands if band.lowest <= age)
        for age in range(121)
    }
    check(demography.age_band("x"), cases | {None: 98})


def test_exactly_one_sex_flag_is_true(check):
    flags = demography.sex_flags("x", demography.ESTIMATE_SEXES)
    true_flags_sql = ", ".join(
        sql.null_unless(sql.literal(name), flag) for name, flag in flags.items()
    )
    cases = {" HOMBRE": "es_masculino", "Mujer": "es_femenino", "ambos": "es_total"}
    check(
        f"concat_ws('+', {true_flags_sql})",
        cases | dict.fromkeys(["x", None], "es_desconocido"),
    )


def test_icd_codes_and_chapters(check):
    invalid = dict.fromkeys(["J18.9", "J18-J20", "J1899", "J18\n", "neumonía", None])
    check(
        causes.parse_icd_code("x"),
        {" j189 ": "J189", "R99X": "R99X", "A00": "A00"} | invalid,
    )
    chapters = {
        "U071": "COVID-19",
        "U099": "Otras",
        "D649": "Neoplasias",
        "Y09": "Causas externas",
        None: "Otras",
    }
    check(causes.cause_chapter("x"), chapters)
