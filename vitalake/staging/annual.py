"""Staging for the health ministry's two annual series: death counts and mortality rates."""

from pyspark.sql import DataFrame

from vitalake.functions.numbers import (
    null_if_out_of_range,
    parse_bounded_int,
    number,
    rescale_rate,
    whole_number,
)
from vitalake.functions.sql import null_unless, literal
from vitalake.operators.relational import with_columns, project
from vitalake.operators.schema import Schema, conform_columns
from vitalake.sources.raw import COUNTS_TABLE, RATES_TABLE, RAW_SCHEMAS, RawTables
from vitalake.vocabulary import HOME_COUNTRY, YearRange

STAGED_ANNUAL_SCHEMA = Schema(
    id="bigint",
    source_table="string",
    pais_iso3="string",
    anio="int",
    defunciones="bigint",
    tasa_por_100k="double",
    ingestion_ts="timestamp_ntz",
)

IS_COUNT = f"source_table = {literal(COUNTS_TABLE)}"
IS_RATE = f"source_table = {literal(RATES_TABLE)}"
_COUNT_YEARS = YearRange(2000, 2030)
_RATE_YEARS = YearRange(2000, 2020)


def conform_annual(series_df: DataFrame) -> DataFrame:
    """Conform one or both raw series to the staged schema, without ``id``. Rates are per 100,000."""
    conformed_df = conform_columns(series_df, RAW_SCHEMAS["ministry_series"])
    count_year = parse_bounded_int("data_year", *_COUNT_YEARS)
    rate_year = parse_bounded_int("data_year", *_RATE_YEARS)
    rate = rescale_rate(number("mortality_rate_per_1000"), per=1000)
    parsed_df = project(
        conformed_df.filter(f"{IS_COUNT} OR {IS_RATE}"),
        "source_table",
        "source_note",
        "ingestion_ts",
        anio=f"if({IS_COUNT}, {count_year}, {rate_year})",
        defunciones=null_unless(
            null_if_out_of_range(whole_number("total_deaths", "bigint")), IS_COUNT
        ),
        tasa_por_100k=null_unless(null_if_out_of_range(rate), IS_RATE),
    )
    with_country_df = with_columns(
        parsed_df.distinct(), pais_iso3=literal(HOME_COUNTRY.code)
    )
    return STAGED_ANNUAL_SCHEMA.without("id").select(with_country_df)


def staged_annual(raw: RawTables) -> DataFrame:
    """Build the staged annual rows from both raw series."""
    return conform_annual(raw["ministry_series"])
