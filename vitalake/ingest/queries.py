"""Queries that run workbook conversion on the ``report_cells`` table in a raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.ingest import workbooks
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables


def _run_conversion(spark: SparkSession, data_dir: str) -> workbooks.ConversionResult:
    lake = Lake.scratch(spark)
    cells_df = RawTables(spark, data_dir)["report_cells"]
    return workbooks.convert_reports(lake, cells_df, f"{lake.root}/landing/crosstab")


def detect_report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's age header row and age column labels."""
    return workbooks.detect_report_header(RawTables(spark, data_dir)["report_cells"])


def convert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each workbook as a crosstab CSV and return its deaths by cause, sex and age."""
    return _run_conversion(spark, data_dir).records


def verify_report_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks, then reconcile per-cause totals against the output files."""
    return workbooks.verify_conversion(_run_conversion(spark, data_dir)).codes
