"""Dashboard metrics computed directly from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.analytics import periods, rankings, rates, trends
from vitalake.sources.raw import RawTables
from vitalake.staging.annual import staged_annual
from vitalake.staging.crosstab import staged_crosstab
from vitalake.staging.estimates import staged_estimates
from vitalake.staging.portal import staged_population
from vitalake.staging.registry import staged_registry
from vitalake.warehouse.views import national_view, population_view, regional_view


def _load_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_registry(RawTables(spark, data_dir))


def _load_regional_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_view(staged_estimates(RawTables(spark, data_dir)))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total deaths in 2015-2019 and 2020-2024, and the change between the two periods."""
    return periods.period_change(_load_deaths(spark, data_dir))


def period_change_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in deaths between the two periods by department."""
    return periods.period_change_by_department(_load_deaths(spark, data_dir))


def period_change_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in deaths between the two periods by age band and sex."""
    return periods.period_change_by_age_and_sex(_load_deaths(spark, data_dir))


def cause_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each cause group's share of deaths between the two periods."""
    return periods.cause_share_shift(_load_deaths(spark, data_dir))


def care_setting_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in share of deaths between the two periods by place of death and by care received."""
    return periods.care_setting_shift(_load_deaths(spark, data_dir))


def years_of_life_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return years of potential life lost before age 70 by cause group and period."""
    return periods.years_of_life_lost(_load_deaths(spark, data_dir))


def country_burden_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's estimated deaths, regional share and change between periods."""
    return periods.country_burden_change(_load_regional_view(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deaths from 2015 to 2024."""
    return trends.monthly_series(_load_deaths(spark, data_dir))


def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual deaths, labelled by period."""
    return trends.annual_series(_load_deaths(spark, data_dir))


def demographic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual deaths by life stage and by sex."""
    return trends.demographic_series(_load_deaths(spark, data_dir))


def annual_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ministry's official death rate per year."""
    return trends.annual_mean_rate(
        national_view(staged_annual(RawTables(spark, data_dir)))
    )


def country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated deaths per year and country, in total and by cause group."""
    return trends.country_trend(_load_regional_view(spark, data_dir))


def top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cause groups with the most registered deaths."""
    return rankings.top_causes(_load_deaths(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 departments with the most registered deaths."""
    return rankings.top_departments(_load_deaths(spark, data_dir))


def top_causes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cause groups for each of two countries whose sources code causes differently."""
    raw = RawTables(spark, data_dir)
    return rankings.top_causes_per_country(staged_registry(raw), staged_crosstab(raw))


def leading_cause_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause group with the most deaths in each department."""
    return rankings.leading_cause_per_department(_load_deaths(spark, data_dir))


def cause_department_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered deaths by cause group and department."""
    return rankings.cause_department_matrix(_load_deaths(spark, data_dir))


def rate_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered deaths per 100,000 inhabitants by year, sex and age band."""
    raw = RawTables(spark, data_dir)
    return rates.rate_per_100k(
        staged_registry(raw), population_view(staged_population(raw))
    )


def age_adjusted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual death rates by sex, age-adjusted to control for population ageing."""
    raw = RawTables(spark, data_dir)
    return rates.age_adjusted_rate(
        staged_registry(raw), population_view(staged_population(raw))
    )


def suppress_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detailed death counts for publication, with counts below five suppressed."""
    return rates.suppress_small_cells(_load_deaths(spark, data_dir))


def rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual deaths per 100,000 inhabitants by department, since raw counts mostly reflect population size."""
    raw = RawTables(spark, data_dir)
    return rates.rate_by_department(staged_registry(raw), raw["department_population"])


def cause_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cause group's deaths, share and rank per year."""
    return trends.cause_series(_load_deaths(spark, data_dir))
