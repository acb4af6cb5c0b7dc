"""Measure crosswalk and dictionary coverage of the registry, and identify missing mappings."""

from pyspark.sql import DataFrame

from vitalake.functions.causes import icd_prefix, is_ill_defined
from vitalake.functions.numbers import percent
from vitalake.functions.sql import Sql, null_unless, literal, map_lookup, is_in
from vitalake.functions.text import squeeze
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import materialize
from vitalake.staging.codebook import CODED_COLUMNS, UNKNOWN_MARKERS
from vitalake.staging.crosswalk import NAME_ONLY, OVERRIDE, RANGE


def compute_mapping_coverage(deaths: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count each year's deaths by crosswalk tier, or by the reason they are unmapped."""

    def sum_deaths_where(condition: Sql) -> Sql:
        return f"sum(if({condition}, deaths, 0))"

    prefixes = project(deaths, "anio_ocurrencia", prefix=icd_prefix("cie10_code"))
    counts = aggregate(prefixes, "anio_ocurrencia", "prefix", deaths="count(*)")
    return aggregate(
        counts.join(crosswalk, "prefix", "left"),
        "anio_ocurrencia",
        defunciones="sum(deaths)",
        by_range=sum_deaths_where(f"tier = {literal(RANGE)}"),
        by_override=sum_deaths_where(f"tier = {literal(OVERRIDE)}"),
        name_only=sum_deaths_where(f"tier = {literal(NAME_ONLY)}"),
        ill_defined=sum_deaths_where(f"tier IS NULL AND {is_ill_defined('prefix')}"),
        no_code=sum_deaths_where("prefix IS NULL"),
        unmapped=sum_deaths_where(f"tier IS NULL AND NOT {is_ill_defined('prefix')}"),
        coverage_pct=percent(sum_deaths_where("gbd_code IS NOT NULL"), "sum(deaths)"),
    )


def unmapped_causes(deaths: DataFrame) -> DataFrame:
    """Rank ICD prefixes that have no cause group by the coverage an override would add.

    The unpartitioned windows process one row per prefix, and there are at most 2,600 prefixes.
    """
    unmapped_prefixes = project(
        deaths, prefix=null_unless(icd_prefix("cie10_code"), "gbd_nombre IS NULL")
    )
    counts = aggregate(unmapped_prefixes, "prefix", defunciones="count(*)")
    order_by = "ORDER BY defunciones DESC, prefix"
    return project(
        with_columns(counts, all_deaths="sum(defunciones) OVER ()").filter(
            "prefix IS NOT NULL"
        ),
        "prefix",
        "defunciones",
        posicion=f"row_number() OVER ({order_by})",
        gain_pct=percent("defunciones", "all_deaths"),
        cumulative_gain_pct=percent(
            f"sum(defunciones) OVER ({order_by})", "all_deaths"
        ),
        ill_defined=is_ill_defined("prefix"),
    )


def find_unlisted_codes(
    raw_deaths: DataFrame, dictionary_entries: DataFrame
) -> DataFrame:
    """Find values in coded columns that match neither a code nor a label in their dictionary block.

    Staging passes these values through, so each appears as a separate category in reports.
    """
    unpivoted_df = raw_deaths.unpivot(
        "anio", list(CODED_COLUMNS), "column_name", "value"
    )
    # Materialize, or Spark pushes the join below the aggregation and cleans every cell, not just distinct values.
    counts = materialize(
        aggregate(unpivoted_df, "column_name", "value", "anio", copies="count(*)")
    )
    blocks_by_column = {column: spec.block for column, spec in CODED_COLUMNS.items()}
    cleaned_values = with_columns(
        counts,
        value=squeeze("value"),
        variable=map_lookup("column_name", blocks_by_column),
    )
    populated_values = cleaned_values.filter(
        f"NOT {is_in('value', ('', *UNKNOWN_MARKERS))}"
    )
    valid_values = project(
        dictionary_entries, "variable", value="explode(array(codigo, etiqueta))"
    )
    return aggregate(
        populated_values.join(valid_values, ["variable", "value"], "anti"),
        "column_name",
        "value",
        row_count="sum(copies)",
        first_file_year="min(anio)",
        last_file_year="max(anio)",
    )
