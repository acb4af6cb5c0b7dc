"""Test that staging builds each wide row only once. All death records are synthetic."""

from tests import samples
from tests.support import get_physical_plan
from vitalake.operators.sizing import materialize
from vitalake.staging.codebook import InlineCodebook
from vitalake.staging.registry import label_deaths, parse_deaths


def test_labels_and_derived_columns_use_single_projection(spark):
    codebook = InlineCodebook([("Sexo del difunto(a)", "1", "Hombre")])
    parsed_df = materialize(parse_deaths(samples.deaths(spark, {}), codebook))
    assert get_physical_plan(label_deaths(parsed_df, codebook)).count("Project [") == 1
