"""Jobs that fit and save the models and publish their predictions.

Each job scans its input several times, so inputs should be materialized tables.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from vitalake.functions.sql import literal
from vitalake.models import forest, seasonal, segments
from vitalake.models.features import FEATURE_TABLE, SHARE_TABLES
from vitalake.models.forest import ForestSettings
from vitalake.models.segments import SegmentSettings
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.sizing import materialize
from vitalake.session import map_concurrently, run_concurrently, utc_now
from vitalake.sources.lake import Lake, lake_job
from vitalake.vocabulary import PRE_COVID

log = logging.getLogger(__name__)

BASELINE_MODEL = "models.excess_baseline"
FORECAST_MODEL = "models.forecast"
FOREST_MODEL = "models.forest"
EXCESS_TABLE = "predictions.excess"
TRAINING_LOG_TABLE = "audit.trained_models"


def segments_model_path(lake: Lake) -> str:
    """Return the path of the saved segmentation pipeline."""
    return f"{lake.root}/models/segments"


def _publish_predictions(lake: Lake, table: str, predictions: DataFrame) -> DataFrame:
    stored_df = lake.replace(table, predictions)
    lake.export(table, ["parquet", "csv"])
    return stored_df


def train_excess(lake: Lake, features: DataFrame) -> DataFrame:
    """Fit and save the 2015-2019 baseline, and publish monthly excess deaths against it."""
    totals = seasonal.compute_monthly_totals(features)
    baseline = lake.replace(BASELINE_MODEL, seasonal.fit_seasonal(totals, PRE_COVID))
    return _publish_predictions(
        lake, EXCESS_TABLE, seasonal.excess_over_baseline(totals, baseline)
    )


def train_forecast(lake: Lake, features: DataFrame) -> DataFrame:
    """Fit and save a model on data from 2022 onward, and publish its monthly and yearly forecasts."""
    model = seasonal.fit_seasonal(
        seasonal.compute_monthly_totals(features), seasonal.NEW_NORMAL_YEARS
    )
    monthly_forecast = seasonal.build_national_forecast(
        lake.replace(FORECAST_MODEL, model)
    )
    stored_df, _ = run_concurrently(
        lake.spark,
        lambda: _publish_predictions(lake, "predictions.forecast", monthly_forecast),
        lambda: lake.replace(
            "predictions.forecast_yearly",
            seasonal.aggregate_yearly_forecast(monthly_forecast),
        ),
    )
    return stored_df


@dataclass(frozen=True)
class FitResult[Model]:
    """A saved model, its input rows with predictions, and its evaluation score."""

    model: Model
    rows: DataFrame
    score: float | None


def save_forest(
    lake: Lake, split_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the forest to the training rows of a split and store it, with its encoding, as ``models.forest``."""
    return lake.replace(FOREST_MODEL, forest.fit_forest(split_df, settings))


def train_forest(
    lake: Lake, features: DataFrame, settings: ForestSettings = ForestSettings()
) -> FitResult[DataFrame]:
    """Fit and save the forest, then predict on all rows; the score is R² on the test set."""
    split_df = forest.split_train_test(features, settings)
    model = save_forest(lake, split_df, settings)
    predictions = materialize(forest.predict(model, split_df))
    r2 = forest.compute_test_r2(predictions)
    log.info("A forest with %s has a test R² of %s", settings, r2)
    return FitResult(
        model, with_columns(predictions, r2_test=f"double({literal(r2)})"), r2
    )


def publish_importance(lake: Lake, model: DataFrame, features: DataFrame) -> DataFrame:
    """Publish the forest's most important features."""
    return _publish_predictions(
        lake,
        "predictions.importance",
        forest.compute_feature_importance(model, features),
    )


def save_segments(
    lake: Lake, shares: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> PipelineModel:
    """Fit and save the segmentation pipeline, including its scaler."""
    model = segments.fit_segments(shares, settings)
    model.write().overwrite().save(segments_model_path(lake))
    return model


def train_segments(
    lake: Lake, shares: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> FitResult[PipelineModel]:
    """Fit and save the segmentation, then assign all rows to clusters; the score is the mean silhouette."""
    model = save_segments(lake, shares, settings)
    clustered_df = model.transform(shares)
    score = segments.silhouette(clustered_df)
    log.info("Segments with %s have a silhouette of %s", settings, score)
    assignments = project(
        clustered_df,
        "departamento",
        "periodo",
        "cluster",
        silhouette=f"double({literal(score)})",
    )
    return FitResult(model, assignments, score)


def publish_transitions(lake: Lake, clustered_df: DataFrame) -> DataFrame:
    """Publish each department's pre and post segments, and write the change count to ``audit.segment_changes``."""
    transitions = _publish_predictions(
        lake, "predictions.segments", segments.compute_segment_transitions(clustered_df)
    )
    lake.replace(
        "audit.segment_changes",
        aggregate(transitions, departments="count(*)", changed="count_if(cambio)"),
    )
    return transitions


@dataclass(frozen=True)
class _TrainingRecord:
    """Metrics and metadata written to the training log for one model."""

    metric: str
    value: float | None
    input_rows: int
    parameters: Mapping
    published: DataFrame

    def log_entry(self, model_name: str) -> DataFrame:
        return aggregate(
            self.published,
            model_name=literal(model_name),
            metric=literal(self.metric),
            value=f"double({literal(self.value)})",
            input_rows=f"bigint({self.input_rows})",
            written_rows="count(*)",
            parameters=literal(json.dumps(self.parameters)),
            trained_at=literal(utc_now()),
        )


@lake_job
def train_models(
    lake: Lake,
    forest_settings: ForestSettings = ForestSettings(),
    segment_settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Fit, save and publish all four models from the stored feature tables.

    Returns one row per model with its parameters and metric, which is also appended to
    ``audit.trained_models``.
    """
    features = lake[FEATURE_TABLE]
    shares = union_sources(lake[table] for table in SHARE_TABLES.values())

    def run_excess() -> _TrainingRecord:
        published_df = train_excess(lake, features)
        fit = lake[BASELINE_MODEL].first()
        return _TrainingRecord(
            "r2_pre", fit.r2, fit.training_months, {"years": PRE_COVID}, published_df
        )

    def run_forecast() -> _TrainingRecord:
        published_df = train_forecast(lake, features)
        fit = lake[FORECAST_MODEL].first()
        return _TrainingRecord(
            "r2_fit",
            fit.r2,
            fit.training_months,
            {"years": seasonal.NEW_NORMAL_YEARS},
            published_df,
        )

    def run_forest() -> _TrainingRecord:
        fit = train_forest(lake, features, forest_settings)
        published_df = publish_importance(lake, fit.model, features)
        return _TrainingRecord(
            "r2_test",
            fit.score,
            features.count(),
            asdict(forest_settings),
            published_df,
        )

    def run_segmentation() -> _TrainingRecord:
        fit = train_segments(lake, shares, segment_settings)
        published_df = publish_transitions(lake, fit.rows)
        return _TrainingRecord(
            "silhouette",
            fit.score,
            shares.count(),
            asdict(segment_settings),
            published_df,
        )

    trainers = {
        "excess": run_excess,
        "forecast": run_forecast,
        "drivers": run_forest,
        "segments": run_segmentation,
    }
    entries = map_concurrently(
        lake.spark, lambda name: trainers[name]().log_entry(name), trainers
    )
    training_log = union_sources(entries.values())
    lake.append(TRAINING_LOG_TABLE, training_log)
    return training_log


def score(lake: Lake, features: DataFrame) -> DataFrame:
    """Add ``esperado_nacional`` and ``prediccion`` to feature rows using only the saved models."""
    expected_df = seasonal.with_expected_deaths(features, lake[BASELINE_MODEL])
    return forest.predict(
        lake[FOREST_MODEL],
        project(expected_df, *features.columns, esperado_nacional="esperado"),
    )
