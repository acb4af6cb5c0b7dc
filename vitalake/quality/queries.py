"""Entry points that compute data quality reports directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.quality import (
    completeness,
    coverage,
    deliveries,
    keys,
    profiling,
    reconciliation,
)
from vitalake.session import run_concurrently
from vitalake.sources.raw import RawTables
from vitalake.staging import estimates
from vitalake.staging.annual import staged_annual
from vitalake.staging.crosstab import staged_crosstab
from vitalake.staging.crosswalk import build_range_crosswalk
from vitalake.staging.dictionaries import parse_block_dictionary
from vitalake.staging.portal import staged_indicators, staged_population
from vitalake.staging.registry import RegistryStager, staged_registry
from vitalake.warehouse.views import regional_view


def audit_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deaths double-counted by duplicate cause rows in each cross-tab."""
    return keys.audit_duplicate_keys(RawTables(spark, data_dir)["crosstab_deaths"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan keys in files from 2020 onward against dimensions built from earlier files."""
    return keys.check_foreign_keys(staged_registry(RawTables(spark, data_dir)))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deaths mapped by each cause crosswalk tier, and those left unmapped, per year."""
    raw = RawTables(spark, data_dir)
    return coverage.compute_mapping_coverage(
        staged_registry(raw), build_range_crosswalk(raw["cause_groups"])
    )


def unmapped_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped cause prefixes by the coverage an override would add."""
    return coverage.unmapped_causes(staged_registry(RawTables(spark, data_dir)))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry values missing from the dictionary, with their first and last file years."""
    raw = RawTables(spark, data_dir)
    return coverage.find_unlisted_codes(
        raw["registry_deaths"], parse_block_dictionary(raw["dictionary_lines"])
    )


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose estimates are dropped because they have no country code."""
    raw = RawTables(spark, data_dir)
    return estimates.find_unmapped_locations(
        raw["burden_estimates"], raw["country_codes"]
    )


def resent_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged death records that are duplicates resent in another file, per year."""
    raw = RawTables(spark, data_dir)
    return completeness.count_resent_deaths(
        RegistryStager.from_raw(raw).parse(raw["registry_deaths"])
    )


def registration_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative registration completeness by year of death and delay in years."""
    return completeness.registration_delay(staged_registry(RawTables(spark, data_dir)))


def profile_registry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, unknown markers and distinct values per raw registry column and year."""
    return profiling.profile_registry_columns(
        RawTables(spark, data_dir)["registry_deaths"]
    )


def check_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of the population age bands with the published totals."""
    return reconciliation.check_population_totals(
        staged_population(RawTables(spark, data_dir))
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly death totals across all five sources."""
    raw = RawTables(spark, data_dir)
    sources = run_concurrently(
        spark,
        lambda: staged_registry(raw),
        lambda: staged_annual(raw),
        lambda: regional_view(estimates.staged_estimates(raw)),
        lambda: staged_indicators(raw),
        lambda: staged_crosstab(raw),
    )
    return reconciliation.compare_sources(*sources)
