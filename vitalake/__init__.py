"""Mortality statistics on Spark: ingestion, staging, warehousing, reporting and modelling."""

__version__ = "0.1.0"
