"""Tests for mapping staged rows to dimension members. All values are synthetic."""

from tests.support import make_df, rows
from vitalake.warehouse.members import REGISTRY_PROFILES


def test_strips_one_gender_suffix_without_regex(spark):
    status_expr = REGISTRY_PROFILES["registry"]["estado_civil"]
    cases = {
        "Casado(a)": "Casado",
        "Uñido (a)": "Uñido",
        "x(a)(a)": "x(a)",
        "x(a) ": "x(a)",
        "(a)": "",
    }
    cases |= {"x(a)\n": "x(a)\n", None: "Desconocido"}

    assert (
        dict(rows(make_df(spark, estado_civil=cases), "estado_civil", status_expr))
        == cases
    )
    assert "regexp" not in status_expr
