"""Test staging rules on edge cases that are rare in the sample tables. All rows are synthetic."""

import pytest

from tests import samples
from tests.support import BOM, NBSP, assert_same_rows, make_raw_df, rows
from vitalake.staging.annual import conform_annual
from vitalake.staging.codebook import InlineCodebook, JoinedCodebook, load_codebook
from vitalake.staging.crosstab import conform_crosstabs, unpivot_bands
from vitalake.staging.crosswalk import build_range_crosswalk
from vitalake.staging.dictionaries import parse_block_dictionary
from vitalake.staging.estimates import conform_estimates
from vitalake.staging.portal import conform_indicators
from vitalake.staging.registry import (
    RegistryStager,
    deduplicate_deaths,
    label_deaths,
    parse_deaths,
)


def test_header_rows_do_not_start_or_end_dictionary_block(spark):
    lines = [
        ("", "0", "Before any block"),
        (" A ", "1", "one"),
        ("Valor", "Código", "Etiqueta"),
        ("Another title", "Código", ""),
        (None, None, None),
        (None, "01", "zero one"),
        (None, "2", " "),
        ("B", None, None),
        (None, "1", "uno"),
        ("A", "1", "one again"),
    ]
    expected = [("A", "1", "one again"), ("A", "01", "zero one"), ("B", "1", "uno")]
    assert_same_rows(
        rows(parse_block_dictionary(samples.dictionary(spark, lines))), expected
    )


@pytest.mark.parametrize(
    ("max_inline", "kind"), [(100, InlineCodebook), (1, JoinedCodebook)]
)
def test_both_codebooks_decode_dictionary_edge_cases(spark, max_inline, kind):
    entries = {"1": "Sur", "2": "Sur", "3": "1", "4": "two\nlines", "5": "Ignorado"}
    entries |= {"Desconocido": "Norte", "a  b": "x"}
    lines = [("Departamento de ocurrencia", *entry) for entry in entries.items()]
    expected_labels = {
        "1": "Sur",
        f"{BOM}2\t": "Sur",
        f"Sur{NBSP}": "Sur",
        "3": "1",
        "4": "two\nlines",
        "two\nlines": "two lines",
        "Desconocido": "Norte",
        "a  b": "a b",
        "01": "01",
        "IGNORADO": "IGNORADO",
        **dict.fromkeys(["5", " Ignorado", "No  Especificado", "", " ", None]),
    }
    codebook = load_codebook(samples.dictionary(spark, lines), max_inline)
    parsed_df = parse_deaths(
        samples.deaths(spark, *({"depocu": value} for value in expected_labels)),
        codebook,
    )

    assert isinstance(codebook, kind)
    assert_same_rows(
        rows(label_deaths(parsed_df, codebook), "dep_ocurrencia"),
        zip(expected_labels.values()),
    )
    deduplicated_df = label_deaths(deduplicate_deaths(parsed_df), codebook)
    assert_same_rows(
        rows(deduplicated_df, "dep_ocurrencia"), zip(set(expected_labels.values()))
    )


def test_deaths_identical_after_staging_are_deduplicated_per_file(spark):
    duplicates = [
        {},
        {"depocu": "Sololá"},
        {"caudef": " i219"},
        {"edadif": "+70"},
        {"puedif": "5"},
        {"ocur": "Ignorado"},
    ]
    infants = [{"perdif": "2", "edadif": months} for months in ("3", "9")]
    unique_records = [
        {"source_file": "other.csv"},
        {"mesocu": "Agosto"},
        {"depocu": "", "mupocu": "1"},
    ]
    deaths_df = samples.deaths(spark, *duplicates, *infants, *unique_records)
    stager = samples.make_stager(spark)

    assert stager.conform(deaths_df).count() == 2 + len(unique_records)
    assert stager.conform(deaths_df, deduplicate=False).count() == deaths_df.count()


def test_staging_runs_without_dictionaries(spark):
    stager = RegistryStager(
        samples.dictionary(spark, [], []),
        make_raw_df(spark, "cause_groups", *samples.GROUPS),
    )
    staged_df = stager.conform(samples.deaths(spark, {}))
    assert rows(staged_df, "dep_ocurrencia", "cie10_nombre", "gbd_nombre") == [
        ("1", None, "Heart")
    ]


def test_crosswalk_maps_prefix_using_first_unambiguous_tier(spark):
    groups_df = make_raw_df(
        spark,
        "cause_groups",
        {
            "gbd_nombre": "a",
            "gbd_code": "A",
            "icd_ranges": "A99.2 - B01.9, B00, C05-C01, otros, D01-, -D02, e01",
        },
        {
            "gbd_nombre": "b",
            "gbd_code": "B",
            "icd_ranges": "B01,Z99",
            "override_codes": ["B00", "A99", "A999", None],
        },
        {"gbd_nombre": "c", "gbd_code": "C", "name_only_codes": ["B01"]},
        {
            "gbd_nombre": "d",
            "gbd_code": "D",
            "icd_ranges": "Z99",
            "override_codes": ["A99"],
        },
    )
    expected = [
        ("A99", "range", "a", "A"),
        ("B00", "override", "b", "B"),
        ("B01", "name_only", "c", None),
    ]
    assert_same_rows(
        rows(
            build_range_crosswalk(groups_df), "prefix", "tier", "gbd_nombre", "gbd_code"
        ),
        expected,
    )


@pytest.mark.parametrize(("repeats", "one_to_four"), [("sum", 9), ("first", 5)])
def test_sub_causes_are_summed_or_dropped(spark, repeats, one_to_four):
    key = {"codigo": "095", "sexo": "Hombres"}
    subtotal = {"edad_1": "3", "edad_2": "2.5", "menores_de_5": "99"}
    sub_cause = {"edad_1": "-", "edad_1_a_4": "4"}
    crosstabs_df = make_raw_df(
        spark,
        "crosstab_deaths",
        key | subtotal,
        key | sub_cause,
        key | {"sexo": "Total", "edad_1": "9"},
    )

    deaths_by_band = dict(
        rows(unpivot_bands(crosstabs_df, repeats), "grupo_edad", "defunciones")
    )

    assert (
        len(deaths_by_band) == 20
        and deaths_by_band.pop("1 a 4") == one_to_four
        and set(deaths_by_band.values()) == {None}
    )


def test_crosstab_rows_with_placeholder_codes_are_deduplicated(spark):
    records = [
        {"codigo": code, "sexo": "Mujeres", "edad_1": n}
        for code, n in (("-", "1"), ("..", "1"), (None, "-2"))
    ]
    crosstabs_df = make_raw_df(spark, "crosstab_deaths", *records)

    staged_df = conform_crosstabs(
        crosstabs_df,
        make_raw_df(spark, "short_list"),
        make_raw_df(spark, "cause_groups"),
    )

    assert rows(staged_df, "count(*)", "count(causa_codigo)", "sum(defunciones)") == [
        (21, 0, 1)
    ]


def test_conform_estimates_nulls_inconsistent_bounds_and_drops_invalid_rows(spark):
    valid_record = {
        "location_name": "Panama",
        "data_year": "2020",
        "val": "5",
        "measure_name": "DALYs (years (healthy)) ",
    }
    invalid_values = [
        {"val": "NaN"},
        {"val": "-1"},
        {"data_year": "2024"},
        {"location_name": "panama"},
    ]
    bounds = [
        {"lower_bound": "6", "upper_bound": "5"},
        {"lower_bound": "0", "upper_bound": "4"},
    ]
    estimates_df = make_raw_df(
        spark,
        "burden_estimates",
        *(valid_record | override for override in invalid_values + bounds + bounds),
    )
    country_records = [
        {"country_name": "Panama", "country_code": "PAN"},
        {"country_name": "panama"},
    ]
    countries_df = make_raw_df(spark, "country_codes", *country_records)

    staged_df = conform_estimates(
        estimates_df, countries_df, make_raw_df(spark, "cause_groups")
    )

    expected = [("DALYs", None, 5.0), ("DALYs", 0.0, None)]
    assert_same_rows(
        rows(staged_df, "medida", "limite_inferior", "limite_superior"), expected
    )


def test_small_counts_can_be_suppressed_and_missing_age_maps_to_unknown(spark):
    indicators_df = make_raw_df(
        spark,
        "indicator_deaths",
        {"deaths": float("nan")},
        {"deaths": 7.0},
        {"deaths": 4.0},
    )
    columns = ("deaths", "sensitive_cell_flag", "id_etario", "country_code")

    assert rows(conform_indicators(indicators_df), *columns) == [(4.0, True, 98, "GTM")]
    assert rows(
        conform_indicators(indicators_df, blank_small_counts=True), *columns
    ) == [(None, True, 98, "GTM")]


def test_ministry_rate_series_stages_without_total_deaths_column(spark):
    rate_record = {
        "source_table": "annual_rates",
        "data_year": "2021",
        "mortality_rate_per_1000": "5.5",
    }
    staged_df = conform_annual(
        make_raw_df(spark, "ministry_series", rate_record, rate_record).drop(
            "total_deaths"
        )
    )
    assert rows(staged_df, "anio", "defunciones", "tasa_por_100k") == [
        (None, None, 550.0)
    ]
