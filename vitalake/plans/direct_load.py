"""Load portal exports directly into the staging layer for a quick refresh, bypassing the raw layer."""

from pyspark.sql import DataFrame

from vitalake.functions.sql import literal
from vitalake.ingest.exports import INDICATORS, POPULATION
from vitalake.ingest.jobs import read_exports
from vitalake.operators.records import with_row_id
from vitalake.operators.relational import aggregate, with_columns, union_sources
from vitalake.session import run_concurrently, utc_now
from vitalake.sources.lake import Lake, lake_job
from vitalake.staging.portal import (
    STAGED_INDICATORS_SCHEMA,
    STAGED_POPULATION_SCHEMA,
    conform_indicators,
    conform_population,
)


def _summarize_table(staged_df: DataFrame, table_kind: str, measure: str) -> DataFrame:
    return aggregate(
        with_columns(staged_df, table_kind=literal(table_kind)),
        "table_kind",
        "country_code",
        "data_year",
        row_count="count(*)",
        flagged_rows="count_if(sensitive_cell_flag)",
        measure_total=f"sum({measure})",
    )


@lake_job
def load_exports_to_stage(lake: Lake, landing: str) -> DataFrame:
    """Overwrite both staged portal tables and return control totals per table, country and year."""
    load_time = utc_now()

    def load_indicators() -> DataFrame:
        conformed_df = conform_indicators(
            read_exports(lake, landing, INDICATORS, load_time)
        )
        staged_df = lake.replace(
            "stage.indicators",
            with_row_id(conformed_df),
            declared=STAGED_INDICATORS_SCHEMA,
        )
        return _summarize_table(staged_df, "deaths_by_age_group", "deaths")

    def load_population() -> DataFrame:
        conformed_df = conform_population(
            read_exports(lake, landing, POPULATION, load_time)
        )
        staged_df = lake.replace(
            "stage.population",
            with_row_id(conformed_df),
            declared=STAGED_POPULATION_SCHEMA,
        )
        return _summarize_table(staged_df, "population_distribution", "population")

    return union_sources(run_concurrently(lake.spark, load_indicators, load_population))
