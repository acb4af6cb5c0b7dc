"""Test reports on edge cases missing from the sample tables: ties, zeros and empty input. All rows are synthetic."""

from datetime import datetime

import pytest

from tests import samples
from tests.support import assert_same_rows, make_df, make_raw_df, rows
from vitalake.analytics import periods, rankings, rates, trends
from vitalake.quality import completeness, deliveries, keys
from vitalake.sources.raw import REGISTRY_COLUMNS


def make_lines_df(spark, **files):
    lines = [
        {"file_path": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return make_raw_df(spark, "landing_lines", *lines)


def test_period_without_deaths_has_null_relative_change_and_shares(spark):
    deaths_df = make_df(
        spark,
        anio_ocurrencia=[2014, 2020, 2024, 2025, None],
        gbd_nombre=["a", "a", None, "b", "b"],
    )

    assert rows(periods.period_change(deaths_df)) == [(0, 2, 2, None)]
    assert rows(periods.period_change(deaths_df.filter("false"))) == [(0, 0, 0, None)]
    expected = [(cause, 0, 1, None, 50.0, None) for cause in ("a", "No aplica")]
    assert_same_rows(rows(periods.cause_share_shift(deaths_df)), expected)


def test_site_and_care_shares_each_use_period_total_as_denominator(spark):
    sites = ["Hospital", "Hospital", "Domicilio"]
    care_types = ["Médica", None, None]
    deaths_df = make_df(
        spark,
        anio_ocurrencia=[2019, 2020, 2021],
        tipo_ocurrencia=sites,
        asistencia_medica=care_types,
    )

    shifts = dict(rows(periods.care_setting_shift(deaths_df), "valor", "shift_points"))

    assert shifts == {
        "Hospital": -50,
        "Domicilio": 50,
        "Médica": -100,
        "Desconocido": 100,
    }


def test_old_and_unknown_ages_add_no_years_of_life_lost(spark):
    deaths_df = make_df(
        spark,
        anio_ocurrencia=[2019, 2019, 2020, 2020, 2025],
        edad=[60, 90, 0, None, 1],
        gbd_nombre="aaaaa",
    )
    assert rows(periods.years_of_life_lost(deaths_df)) == [("a", 1, 10, 70, 60, 600.0)]


def test_unmapped_causes_count_in_department_total_but_never_rank_first(spark):
    deaths_df = make_df(
        spark,
        dep_ocurrencia=["Petén", "Peten", "Petén", "Petén", "Izabal", None],
        gbd_nombre=["b", "a", None, None, None, "b"],
    )

    assert rows(rankings.leading_cause_per_department(deaths_df)) == [
        ("Peten", "a", 1, 4, 25.0)
    ]
    matrix_df = rankings.cause_department_matrix(deaths_df).filter("gbd_nombre = 'b'")
    assert rows(matrix_df) == [
        ("b", ["Izabal", "No aplica", "Peten", "Petén"], [0, 1, 0, 1], 2)
    ]


def make_female_population_df(spark, *records):
    years, age_bands, populations = zip(*records, strict=True)
    return make_df(
        spark,
        anio_ocurrencia=years,
        sexo_nombre=["Mujer"] * len(records),
        grupo_edad=age_bands,
        population=populations,
    )


def make_female_deaths_df(spark, *records):
    years, age_band_ids = zip(*records, strict=True)
    return make_df(
        spark,
        anio_ocurrencia=years,
        sexo=["Mujer"] * len(records),
        id_etario=age_band_ids,
    )


def test_rate_is_null_without_population_and_duplicate_keys_do_not_fan_out(spark):
    population_df = make_female_population_df(
        spark, (2019, "1 a 4", 500.0), (2019, "1 a 4", 500.0), (2020, "1 a 4", 0.0)
    )
    result_df = rates.rate_per_100k(
        make_female_deaths_df(spark, (2019, 2), (2020, 2), (2021, 2)), population_df
    )
    assert_same_rows(
        rows(result_df, "defunciones", "tasa_por_100k"),
        [(1, 100.0), (1, None), (1, None)],
    )


def test_population_ageing_raises_crude_rate_but_not_age_adjusted_rate(spark):
    young_population = [(year, "1 a 4", 1000.0) for year in (2019, 2022)]
    population_df = make_female_population_df(
        spark, *young_population, (2019, "85 y más", 10.0), (2022, "85 y más", 30.0)
    )
    deaths_df = make_female_deaths_df(spark, (2019, 19), *[(2022, 19)] * 3)

    result_df = rates.age_adjusted_rate(deaths_df, population_df)

    (crude, adjusted), (later_crude, later_adjusted) = sorted(
        rows(result_df, "tasa_por_100k", "tasa_ajustada_por_100k")
    )
    assert later_crude > 2 * crude and [adjusted, later_adjusted] == pytest.approx(
        [crude, crude]
    )


def test_uncovered_year_has_null_rates_and_missing_age_band_has_null_adjusted_rate(
    spark,
):
    both_bands = [
        (year, band, 1000.0)
        for year in (2009, 2019, 2021)
        for band in ("1 a 4", "85 y más")
    ]
    population_df = make_female_population_df(
        spark, *both_bands, (2020, "1 a 4", 1000.0)
    )

    result_df = rates.age_adjusted_rate(
        make_female_deaths_df(spark, (2009, 2), (2019, 19), (2020, 2)), population_df
    )

    uncovered_rows = [(year, 2, None, None, None) for year in (2009, 2021)]
    expected = [*uncovered_rows, (2019, 2, 1, 50.0, 50.0), (2020, 1, 1, 100.0, None)]
    assert_same_rows(rows(result_df.drop("sexo_nombre")), expected)


def test_deaths_with_null_or_negative_registration_delay_count_in_yearly_total(spark):
    deaths_df = make_df(
        spark,
        anio_ocurrencia=[2020] * 5 + [None],
        anio_registro=[2020, 2020, 2022, 2019, None, 2020],
    )

    result_df = completeness.registration_delay(deaths_df)

    assert_same_rows(
        rows(result_df), [(2020, 0, 2, 40.0), (2020, 2, 1, 60.0), (2020, None, 2, None)]
    )
    assert rows(result_df, "sum(defunciones)") == rows(
        trends.annual_series(deaths_df), "defunciones"
    )


def test_department_rate_uses_latest_valid_record_per_area(spark):
    def make_area(area_id, department, population, ingestion_year=2020, year=2020):
        record = {
            "area_id": area_id,
            "department": department,
            "data_year": year,
            "population": population,
        }
        return record | {"ingestion_ts": datetime(ingestion_year, 1, 1)}

    revised_rows = [
        make_area(1, "Izabal", 900),
        make_area(1, " Petén", 300, 2021),
        make_area(1, "Petén", -1, 2022),
        make_area(1, "", 5, 2022),
    ]
    tied_rows = [
        make_area(2, "Zacapa", 200),
        make_area(2, "Peten", 200),
        make_area(2, "Izabal", 100),
    ]
    unique_rows = [make_area(3, "Zacapa", 7), make_area(3, "Zacapa", 7, year=2021)]
    areas_df = make_raw_df(
        spark, "department_population", *revised_rows, *tied_rows, *unique_rows
    )
    deaths_df = make_df(
        spark,
        anio_ocurrencia=[2020, 2020, 2021],
        dep_ocurrencia=["Petén", "Izabal", None],
    )

    expected = [
        (2020, "Peten", 1, 500, 200.0, 1),
        (2020, "Zacapa", 0, 7, 0.0, 2),
        (2020, "Izabal", 1, None, None, None),
    ]
    assert_same_rows(rows(rates.rate_by_department(deaths_df, areas_df)), expected)


def test_cause_series_is_zero_filled_before_first_occurrence(spark):
    deaths_df = make_df(
        spark,
        anio_ocurrencia=[2014, 2019, 2021, 2021],
        gbd_nombre=["old", None, "Covid", None],
    )

    series = rows(
        trends.cause_series(deaths_df),
        "year(fecha_anio)",
        "gbd_nombre",
        "defunciones",
        "share_pct",
        "posicion",
    )

    expected_2019 = [(2019, "No aplica", 1, 100.0, 1), (2019, "Covid", 0, 0.0, 2)]
    assert_same_rows(
        series,
        [*expected_2019, (2021, "Covid", 1, 50.0, 1), (2021, "No aplica", 1, 50.0, 2)],
    )


def test_every_foreign_key_is_reported_even_with_no_rows_to_check(spark):
    old_deaths_df = samples.make_stager(spark).conform(
        samples.deaths(spark, {"anio": 2019})
    )
    expected = [(key, 0, 0, 0, 0, True) for key in ("cause", "geography", "time")]
    assert_same_rows(rows(keys.check_foreign_keys(old_deaths_df)), expected)


def test_death_counts_as_resent_once_per_additional_file(spark):
    deaths_df = samples.deaths(
        spark,
        {},
        {},
        {"source_file": "b", "sexo": "Hombre"},
        {"source_file": "b", "edadif": "1"},
    )
    result_df = completeness.count_resent_deaths(
        samples.make_stager(spark).parse(deaths_df)
    )
    assert rows(result_df, "defunciones", "resent") == [(3, 1)]


def test_duplicate_or_empty_header_does_not_fail_schema_check(spark):
    lines_df = make_lines_df(
        spark,
        whole=[",".join([*REGISTRY_COLUMNS, "", "DEPREG"])],
        odd=["Sexo,z,Añoreg,a,z"],
    )

    report_df = deliveries.check_file_schemas(lines_df)

    expected = [("whole", 0, [], True, True), ("odd", 27, ["a", "z"], False, False)]
    columns = (
        "file_path",
        "size(missing_columns)",
        "extra_columns",
        "in_order",
        "passed_strict",
    )
    assert_same_rows(rows(report_df, *columns), expected)


def test_single_value_can_widen_inferred_column_type(spark):
    lines_df = make_lines_df(
        spark,
        file=["whole,huge,nan,blank", " 1,1,1, ,surplus", "", f"-2,{10**30},NaN", "3"],
    )
    expected = [
        ("whole", 3, "bigint"),
        ("huge", 2, "double"),
        ("nan", 2, "string"),
        ("blank", 0, "string"),
    ]
    assert_same_rows(
        rows(
            deliveries.infer_file_types(lines_df),
            "column_name",
            "filled",
            "inferred_type",
        ),
        expected,
    )
