"""Entry points that build individual warehouse tables or run full jobs from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.sizing import broadcast_if_small
from vitalake.session import utc_now
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables
from vitalake.staging.annual import staged_annual
from vitalake.staging.estimates import staged_estimates
from vitalake.staging.jobs import stage_all
from vitalake.staging.portal import staged_population
from vitalake.warehouse import dimensions, facts, validation, views


def _read_published_view(view: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def build_staged_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and populate its staging layer."""
    lake = Lake.scratch(spark)
    stage_all(lake, RawTables(spark, data_dir))
    return lake


def build_warehouse_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and populate its staging layer, dimensions and fact tables."""
    lake = build_staged_lake(spark, data_dir)
    dimensions.build_dimensions(lake)
    facts.build_facts(lake)
    return lake


def view_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ministry's annual death counts and rates as the temp view ``view_national``."""
    annual_df = staged_annual(RawTables(spark, data_dir))
    return _read_published_view("view_national", views.national_view(annual_df))


def view_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the region's estimated deaths as the temp view ``view_regional``."""
    estimates_df = staged_estimates(RawTables(spark, data_dir))
    return _read_published_view("view_regional", views.regional_view(estimates_df))


def view_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the national population as the temp view ``view_population``."""
    population_df = staged_population(RawTables(spark, data_dir))
    return _read_published_view("view_population", views.population_view(population_df))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sources, write the eight dimensions and return one summary row per dimension."""
    return dimensions.build_dimensions(build_staged_lake(spark, data_dir))


def build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sources, build the warehouse and return one row of control totals per fact table."""
    lake = build_staged_lake(spark, data_dir)
    dimensions.build_dimensions(lake)
    return facts.build_facts(lake)


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the warehouse, returning one row per table and check."""
    return validation.validate_warehouse(build_warehouse_lake(spark, data_dir)).report
