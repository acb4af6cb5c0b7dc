"""Queries that build the feature tables and run the models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.sql import null_unless, is_in
from vitalake.models import breaks, features, jobs, seasonal
from vitalake.models.forest import ForestSettings, split_train_test
from vitalake.models.seasonal import NEW_NORMAL_YEARS, SERIES_KEY
from vitalake.operators.relational import project
from vitalake.operators.sizing import materialize
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables
from vitalake.staging.registry import staged_registry
from vitalake.vocabulary import PRE_COVID


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(staged_registry(RawTables(spark, data_dir)))


def _compute_excess(features_df: DataFrame, series: tuple[str, ...] = ()) -> DataFrame:
    totals = materialize(seasonal.compute_monthly_totals(features_df, series))
    return seasonal.excess_over_baseline(
        totals, seasonal.fit_seasonal(totals, PRE_COVID, series), series
    )


def _build_national_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = seasonal.compute_monthly_totals(_load_features(spark, data_dir))
    return seasonal.build_national_forecast(
        seasonal.fit_seasonal(totals, NEW_NORMAL_YEARS)
    )


def _load_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.share_matrix(_load_features(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export deaths by month, department, cause chapter, sex and life stage."""
    return features.build_feature_table(
        Lake.scratch(spark), staged_registry(RawTables(spark, data_dir))
    )


def share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export each department's share of deaths by cause chapter, before and from 2020."""
    return features.build_share_tables(
        Lake.scratch(spark), materialize(_load_features(spark, data_dir))
    )


def excess_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly excess deaths against the 2015-2019 trend and seasonality baseline."""
    return jobs.train_excess(
        Lake.scratch(spark), materialize(_load_features(spark, data_dir))
    )


def excess_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly excess deaths by department and cause chapter, with a separate baseline per series."""
    return _compute_excess(_load_features(spark, data_dir), SERIES_KEY).drop(
        "es_pre_covid", "r2"
    )


def excess_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excess deaths by year and month, with the peak year and the total since 2020."""
    return seasonal.summarize_excess(_compute_excess(_load_features(spark, data_dir)))


def excess_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly excess deaths overall, by age (under 65, 65+) and by sex, with a baseline per group."""
    demographics_df = seasonal.explode_demographic_groups(
        _load_features(spark, data_dir)
    )
    return seasonal.aggregate_yearly_excess(
        _compute_excess(demographics_df, ("grupo",)), ("grupo",)
    )


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the strongest level shift in deaths for each department and cause chapter."""
    return breaks.detect_structural_breaks(
        seasonal.compute_monthly_totals(_load_features(spark, data_dir), SERIES_KEY),
        SERIES_KEY,
    )


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 2025-2027 forecast of monthly deaths, trained on data from 2022 onward."""
    return jobs.train_forecast(Lake.scratch(spark), _load_features(spark, data_dir))


def yearly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 2025-2027 national forecast and its lower and upper bounds by year."""
    return seasonal.aggregate_yearly_forecast(_build_national_forecast(spark, data_dir))


def forecast_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the 2025-2027 national forecast into a year-by-month matrix."""
    return seasonal.pivot_forecast(_build_national_forecast(spark, data_dir))


def forecast_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly deaths for 2025-2027 by department and cause chapter."""
    totals = seasonal.compute_monthly_totals(
        _load_features(spark, data_dir), SERIES_KEY
    )
    return seasonal.forecast(
        seasonal.fit_seasonal(totals, NEW_NORMAL_YEARS, SERIES_KEY), SERIES_KEY
    ).drop("sigma", "r2")


def scenario_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project yearly deaths for 2025-2027 from each of three training windows."""
    return seasonal.project_scenario_trends(_load_features(spark, data_dir))


def driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the random forest; return every feature row with its prediction and the test R²."""
    return jobs.train_forest(
        Lake.scratch(spark), materialize(_load_features(spark, data_dir))
    ).rows


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the random forest's 20 most important features."""
    lake = Lake.scratch(spark)
    split_df = split_train_test(
        materialize(_load_features(spark, data_dir)), ForestSettings()
    )
    return jobs.publish_importance(lake, jobs.save_forest(lake, split_df), split_df)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a four-segment model; return each department's segment per period."""
    return jobs.train_segments(Lake.scratch(spark), _load_shares(spark, data_dir)).rows


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish which departments moved to another segment after 2020."""
    lake = Lake.scratch(spark)
    shares = _load_shares(spark, data_dir)
    return jobs.publish_transitions(
        lake, jobs.save_segments(lake, shares).transform(shares)
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature tables, fit and publish all four models, and return one row of metrics per model.

    The linear models have closed-form solutions, so their metrics go in ``exact_value``. The
    other models' metrics depend on random seeds and go in ``learned_value``.
    """
    lake = Lake.scratch(spark)
    features_df = features.build_feature_table(
        lake, staged_registry(RawTables(spark, data_dir))
    )
    features.build_share_tables(lake, features_df)
    is_exact = is_in("model_name", ["excess", "forecast"])
    return project(
        jobs.train_models(lake),
        "model_name",
        "metric",
        "input_rows",
        "written_rows",
        exact_value=null_unless("value", is_exact),
        learned_value=null_unless("value", f"NOT {is_exact}"),
    )
