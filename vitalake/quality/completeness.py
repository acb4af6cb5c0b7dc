"""Completeness checks for yearly death counts: resent duplicates and late registrations."""

from pyspark.sql import DataFrame

from vitalake.functions.numbers import null_if_out_of_range, percent
from vitalake.functions.sql import null_unless
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.staging.registry import build_fingerprint_expr

_DELIVERY_COLUMNS = ("anio", "source_file", "ingestion_ts")


def count_resent_deaths(df: DataFrame) -> DataFrame:
    """Count staged rows that are duplicates apart from their delivery metadata, per year of death.

    Expects parsed registry rows. Staging keeps these duplicates because they could be different
    people, so the result is an upper bound on the overcount they cause in each year.
    """
    data_columns = [column for column in df.columns if column not in _DELIVERY_COLUMNS]
    staged = project(
        df,
        "anio_ocurrencia",
        *_DELIVERY_COLUMNS,
        death=build_fingerprint_expr(data_columns)
    ).distinct()
    return aggregate(
        aggregate(staged, "anio_ocurrencia", "death", deliveries="count(*)"),
        "anio_ocurrencia",
        defunciones="sum(deliveries)",
        resent="sum(deliveries - 1)",
        resent_pct=percent("sum(deliveries - 1)", "sum(deliveries)"),
    )


def registration_delay(deaths: DataFrame) -> DataFrame:
    """Count each year's deaths by registration delay in years, with the cumulative percentage registered.

    Older years indicate how much recent counts are still expected to grow. Deaths whose registration
    year is unknown or precedes the year of death get a null delay and percentage. They still count
    toward the yearly total, so the final cumulative percentage falls short of 100 by their share.
    """
    dated_df = deaths.filter("anio_ocurrencia IS NOT NULL")
    delays = project(
        dated_df,
        "anio_ocurrencia",
        delay_years=null_if_out_of_range("anio_registro - anio_ocurrencia"),
    )
    counts = aggregate(delays, *delays.columns, defunciones="count(*)")
    running_total = "sum(defunciones) OVER (PARTITION BY anio_ocurrencia ORDER BY delay_years NULLS LAST)"
    total = "sum(defunciones) OVER (PARTITION BY anio_ocurrencia)"
    return with_columns(
        counts,
        registered_pct=null_unless(
            percent(running_total, total), "delay_years IS NOT NULL"
        ),
    )
