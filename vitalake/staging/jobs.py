"""Jobs that write the stage layer, one per source."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalake.functions.sql import literal
from vitalake.operators.records import with_row_id
from vitalake.operators.relational import aggregate, union_sources
from vitalake.session import map_concurrently, run_concurrently
from vitalake.sources.lake import Lake, lake_job
from vitalake.sources.partitioning import FILE_KEY, with_file_key
from vitalake.sources.raw import COUNTS_TABLE, RATES_TABLE, RawTables
from vitalake.staging.annual import STAGED_ANNUAL_SCHEMA, staged_annual
from vitalake.staging.crosstab import STAGED_CROSSTAB_SCHEMA, Repeats, staged_crosstab
from vitalake.staging.estimates import (
    STAGED_ESTIMATES_SCHEMA,
    staged_estimates,
    find_unmapped_locations,
)
from vitalake.staging.portal import (
    STAGED_INDICATORS_SCHEMA,
    STAGED_POPULATION_SCHEMA,
    staged_indicators,
    staged_population,
)
from vitalake.staging.registry import STAGED_REGISTRY, RegistryStager

# Staged DataFrames keyed by source name. Sources that were not delivered are omitted.
type Staged = dict[str, DataFrame]

REGISTRY_TABLE = "stage.registry"


def write_registry(lake: Lake, deaths: DataFrame) -> DataFrame:
    """Replace ``stage.registry`` by staged deaths, with a partition for each delivered file."""
    df = with_row_id(with_file_key(deaths))
    return lake.replace(
        REGISTRY_TABLE, df, declared=STAGED_REGISTRY, partition_by=[FILE_KEY]
    ).drop(FILE_KEY)


def restage_files(lake: Lake, deaths: DataFrame, stager: RegistryStager) -> None:
    """Stage or restage complete source files, overwriting only their partitions.

    Deduplication is scoped to each file, so this produces the same rows as a full rebuild.
    """
    next_id = (
        aggregate(lake[REGISTRY_TABLE], free_id="coalesce(max(id) + 1, 0)")
        .first()
        .free_id
    )
    df = with_row_id(with_file_key(stager.conform(deaths, by_file=True)), next_id)
    lake.replace_partitions(REGISTRY_TABLE, df, [FILE_KEY])
    lake.publish(REGISTRY_TABLE)


def stage_registry(
    lake: Lake, raw: RawTables, *, deduplicate: bool = True
) -> DataFrame:
    """Replace ``stage.registry``."""
    stager = RegistryStager.from_raw(raw)
    return write_registry(
        lake,
        stager.conform(raw["registry_deaths"], deduplicate=deduplicate, by_file=True),
    )


def stage_crosstab(
    lake: Lake, raw: RawTables, *, repeats: Repeats = "sum"
) -> DataFrame:
    """Overwrite ``stage.crosstab``."""
    df = with_row_id(staged_crosstab(raw, repeats))
    return lake.replace("stage.crosstab", df, declared=STAGED_CROSSTAB_SCHEMA)


def stage_estimates(lake: Lake, raw: RawTables) -> DataFrame:
    """Overwrite ``stage.estimates`` and report the locations that have no country code."""
    df = with_row_id(staged_estimates(raw))
    unmapped = find_unmapped_locations(raw["burden_estimates"], raw["country_codes"])
    staged, _ = run_concurrently(
        lake.spark,
        lambda: lake.replace("stage.estimates", df, declared=STAGED_ESTIMATES_SCHEMA),
        lambda: lake.report("unmapped_locations", unmapped),
    )
    return staged


def stage_indicators(
    lake: Lake, raw: RawTables, *, blank_small_counts: bool = False
) -> DataFrame:
    """Overwrite ``stage.indicators``."""
    df = with_row_id(staged_indicators(raw, blank_small_counts=blank_small_counts))
    return lake.replace("stage.indicators", df, declared=STAGED_INDICATORS_SCHEMA)


def stage_population(lake: Lake, raw: RawTables) -> DataFrame:
    """Overwrite ``stage.population``."""
    df = with_row_id(staged_population(raw))
    return lake.replace("stage.population", df, declared=STAGED_POPULATION_SCHEMA)


def stage_annual(lake: Lake, raw: RawTables) -> DataFrame:
    """Overwrite ``stage.annual_counts`` and ``stage.annual_rates`` and return their union."""
    series = staged_annual(raw)

    def write_table(table: str) -> DataFrame:
        df = with_row_id(series.filter(f"source_table = {literal(table)}"))
        return lake.replace(f"stage.{table}", df, declared=STAGED_ANNUAL_SCHEMA)

    return union_sources(
        map_concurrently(lake.spark, write_table, (COUNTS_TABLE, RATES_TABLE)).values()
    )


class Source(NamedTuple):
    """A source's raw table, staging job and output tables."""

    raw_table: str
    stage: Callable[[Lake, RawTables], DataFrame]
    staged_tables: tuple[str, ...]


SOURCES = {
    "registry": Source("registry_deaths", stage_registry, ("registry",)),
    "crosstab": Source("crosstab_deaths", stage_crosstab, ("crosstab",)),
    "estimates": Source("burden_estimates", stage_estimates, ("estimates",)),
    "indicators": Source("indicator_deaths", stage_indicators, ("indicators",)),
    "population": Source("population_counts", stage_population, ("population",)),
    "annual": Source("ministry_series", stage_annual, (COUNTS_TABLE, RATES_TABLE)),
}


@lake_job
def stage_all(lake: Lake, raw: RawTables, but: Collection[str] = ()) -> Staged:
    """Stage every source that has a raw table, excluding those listed in ``but``."""
    source_names = [
        name
        for name, source in SOURCES.items()
        if name not in but and source.raw_table in raw
    ]
    return map_concurrently(
        lake.spark, lambda name: SOURCES[name].stage(lake, raw), source_names
    )


def read_staged(lake: Lake) -> Staged:
    """Read every source that exists in the stage layer."""
    staged = {}
    for name, source in SOURCES.items():
        tables = [f"stage.{table}" for table in source.staged_tables]
        if existing_dfs := [lake[table] for table in tables if table in lake]:
            staged[name] = union_sources(existing_dfs).drop(FILE_KEY)
    return staged
