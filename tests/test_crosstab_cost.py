"""Tests that crosstab staging unpivots as its last step. All rows are synthetic."""

from tests.support import assert_same_rows, get_physical_plan, make_raw_df, rows
from vitalake.staging.crosstab import conform_crosstabs


def test_normalizes_before_unpivot_and_deduplicates_only_uncoded_rows(spark):
    codes_and_counts = [("001", "1"), ("001 ", "1"), ("-", "1"), ("..", "2")]
    records = (
        {"codigo": code, "sexo": "Mujeres", "menores_de_1": "7", "edad_85_y_mas": count}
        for code, count in codes_and_counts
    )
    staged_df = conform_crosstabs(
        make_raw_df(spark, "crosstab_deaths", *records),
        make_raw_df(spark, "short_list", {"causa_codigo": "001"}),
        make_raw_df(spark, "cause_groups", {"gbd_nombre": "Heart"}),
    )

    nonzero_rows = rows(
        staged_df.filter("defunciones > 0 AND es_femenino"),
        "causa_codigo",
        "id_etario",
        "defunciones",
    )
    assert_same_rows(
        nonzero_rows,
        [("001", 1, 7), ("001", 19, 1)] * 2
        + [(None, 1, 7), (None, 19, 1), (None, 19, 2)],
    )
    assert staged_df.count() == 3 * 20 + 1
    assert "lower(" not in get_physical_plan(staged_df).partition("Generate")[0]
