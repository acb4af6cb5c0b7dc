"""End-to-end pipeline from raw tables to excess deaths. Each layer reads persisted upstream output."""

from typing import Literal

from pyspark.sql import DataFrame

from vitalake.functions.sql import fill_null
from vitalake.ingest.incremental import stage_new_loads
from vitalake.models.features import (
    FEATURE_TABLE,
    build_feature_table,
    build_share_tables,
)
from vitalake.models.jobs import EXCESS_TABLE, train_excess
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.sizing import materialize
from vitalake.session import run_concurrently
from vitalake.sources.lake import Lake, lake_job
from vitalake.sources.partitioning import colocate_by_file
from vitalake.sources.raw import RawTables
from vitalake.staging.jobs import REGISTRY_TABLE, read_staged, stage_all, write_registry
from vitalake.staging.registry import RegistryStager
from vitalake.streaming.staging import read_streamed_registry
from vitalake.vocabulary import UNKNOWN_ID
from vitalake.warehouse.dimensions import build_dimensions
from vitalake.warehouse.facts import build_facts
from vitalake.warehouse.runs import logged_run
from vitalake.warehouse.validation import ValidationResult, validate_warehouse
from vitalake.warehouse.views import publish_views, read_registry_view

type RegistrySource = Literal["files", "increments", "stream"]

LAYERS = ("stage", "dimensions", "facts", "validation", "views", "features", "excess")
_PUBLISHED_KEY = ("anio_ocurrencia", "dep_ocurrencia", "cie10_code")


def _build_stage_layer(lake: Lake, raw: RawTables, registry: RegistrySource) -> None:
    stage_all(lake, raw, but=() if registry == "files" else ["registry"])
    if registry == "increments":
        stage_new_loads(lake, RegistryStager.from_raw(raw))
    elif registry == "stream":
        write_registry(lake, colocate_by_file(read_streamed_registry(lake)))


def _build_features(lake: Lake) -> None:
    build_share_tables(lake, build_feature_table(lake, lake[REGISTRY_TABLE]))


@lake_job
def rebuild(
    lake: Lake,
    raw: RawTables | None = None,
    start_at: str = LAYERS[0],
    registry: RegistrySource = "files",
) -> ValidationResult | None:
    """Rebuild every layer from ``start_at`` onward and record the run in the run log.

    ``raw`` defaults to the lake's raw layer. ``registry`` selects the source of death records:
    ingested ``"files"``, appended ``"increments"`` or the staged output of the ``"stream"``.
    An exception aborts downstream layers, but failed validation checks do not. Returns the
    validation result, or ``None`` if the run starts after the validation step.
    """
    steps = {
        "stage": lambda lake: _build_stage_layer(lake, raw or lake.raw, registry),
        "dimensions": build_dimensions,
        "facts": build_facts,
        "validation": validate_warehouse,
        "views": publish_views,
        "features": _build_features,
        "excess": lambda lake: train_excess(lake, lake[FEATURE_TABLE]),
    }
    layers = LAYERS[LAYERS.index(start_at) :]
    with logged_run(lake):
        results = {layer: steps[layer](lake) for layer in layers}
    return results.get("validation")


@lake_job
def update_warehouse(lake: Lake, raw: RawTables | None = None) -> None:
    """Incrementally stage appended registry deliveries and load them into the warehouse.

    Stages only registry files with new rows and other sources that have never been staged. New
    dimension members change the surrogate keys, so all fact tables are then rebuilt from staging.
    """
    raw = raw or lake.raw
    with logged_run(lake):
        excluded_sources = ["registry", *read_staged(lake)]
        run_concurrently(
            lake.spark,
            lambda: stage_new_loads(lake, RegistryStager.from_raw(raw)),
            lambda: stage_all(lake, raw, but=excluded_sources),
        )
        build_dimensions(lake)
        build_facts(lake)


def snapshot_published_counts(lake: Lake) -> DataFrame:
    """Return a snapshot of warehouse ``deaths`` by year, department and cause, unaffected by later updates."""
    return materialize(
        aggregate(read_registry_view(lake), *_PUBLISHED_KEY, deaths="sum(defuncion)")
    )


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of :func:`snapshot_published_counts`, treating missing keys as 0 deaths."""
    union_df = union_sources(
        [
            before.withColumnRenamed("deaths", "before"),
            after.withColumnRenamed("deaths", "after"),
        ]
    )
    measures = {
        f"deaths_{snapshot}": fill_null(f"sum({snapshot})", 0)
        for snapshot in ("before", "after")
    }
    return with_columns(
        aggregate(union_df, *_PUBLISHED_KEY, **measures),
        deaths_added="deaths_after - deaths_before",
    )


def reconcile_layers(lake: Lake) -> DataFrame:
    """Return yearly death counts in the staging, warehouse and feature layers, along with excess deaths."""
    year_column = "anio_ocurrencia"
    union_df = union_sources(
        [
            project(
                lake[REGISTRY_TABLE],
                anio_ocurrencia=fill_null(year_column, UNKNOWN_ID),
                staged="1L",
            ),
            project(read_registry_view(lake), year_column, warehoused="defuncion"),
            project(
                lake[FEATURE_TABLE], anio_ocurrencia="anio", featured="defunciones"
            ),
            project(lake[EXCESS_TABLE], "exceso", anio_ocurrencia="anio"),
        ]
    )
    measures = {
        layer: f"coalesce(sum({layer}), 0)"
        for layer in ("staged", "warehoused", "featured")
    }
    return aggregate(union_df, year_column, **measures, exceso="round(sum(exceso), 1)")
