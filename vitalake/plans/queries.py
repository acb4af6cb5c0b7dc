"""Entry points that run multi-layer pipelines on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from vitalake.ingest.tables import parse_registry_rows
from vitalake.models import jobs
from vitalake.models.features import FEATURE_KEY, feature_table
from vitalake.models.forest import predict
from vitalake.operators.relational import project
from vitalake.operators.sizing import materialize
from vitalake.plans import dashboards
from vitalake.plans.rebuild import rebuild, reconcile_layers
from vitalake.session import run_concurrently
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables
from vitalake.staging.registry import RegistryStager
from vitalake.warehouse.queries import build_warehouse_lake
from vitalake.warehouse.views import publish_views

_COMPARISON_TOLERANCE = 1e-9


def rebuild_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer and reconcile yearly death counts to show that no records were lost."""
    lake = Lake.scratch(spark)
    rebuild(lake, RawTables(spark, data_dir))
    return reconcile_layers(lake)


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then write the data points for all 14 dashboard charts from its views."""
    lake = build_warehouse_lake(spark, data_dir)
    publish_views(lake)
    return dashboards.refresh_dashboards(lake)
