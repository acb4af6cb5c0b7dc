"""The eight dimension tables. Surrogate keys follow natural key order, so rebuilds are deterministic."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.dates import is_pre_covid, month_name
from vitalake.functions.sql import Constant, Sql, literal, fill_null
from vitalake.functions.text import record_hash
from vitalake.operators.ordering import assign_surrogate_key
from vitalake.operators.records import deduplicate_by_key
from vitalake.operators.relational import (
    aggregate,
    union_by_name,
    with_columns,
    distinct_grouping_sets,
    project,
    union_sources,
)
from vitalake.operators.sizing import materialize
from vitalake.session import map_concurrently, utc_now
from vitalake.sources.lake import Lake, lake_job
from vitalake.staging.jobs import Staged, read_staged
from vitalake.vocabulary import (
    AGE_BANDS,
    NO_CODE,
    NO_MONTH,
    NOT_APPLICABLE,
    PUBLISHERS,
    SEX_IDS,
    UNKNOWN,
    UNKNOWN_ID,
)
from vitalake.warehouse import members
from vitalake.warehouse.model import (
    DIMENSIONS,
    get_qualified_table_name,
    get_key_columns,
)


@dataclass(frozen=True)
class ObservedDimension:
    """A dimension whose members are derived from the staged tables.

    Attributes:
        members: Member column expressions, keyed by source.
        key: Natural key columns, in the sort order used to assign surrogate keys.
        resolve: Reduces distinct candidates to one row per natural key.
        unknown: Attribute values of the unknown member, used for unmatched rows.
        stored_as: Expressions for output columns that are not copied directly from the member.
        key_from_stored: Expressions that derive non-persisted key columns from persisted columns.
    """

    members: Mapping[str, members.Member]
    key: tuple[str, ...]
    resolve: Callable[[DataFrame], DataFrame]
    unknown: tuple[Constant, ...]
    stored_as: Mapping[str, Sql] = field(default_factory=dict)
    key_from_stored: Mapping[str, Sql] = field(default_factory=dict)


_PLACE_KEY = ("pais_iso3", "dep_ocurrencia", "mun_ocurrencia")
_PROFILE_KEY = tuple(members.REGISTRY_PROFILES["registry"])


def _select_most_complete_cause(candidates: DataFrame) -> DataFrame:
    nulls_last_order = [
        "cie10_code IS NULL",
        "cie10_nombre IS NULL",
        "gbd_nombre IS NULL",
    ]
    valid_df = candidates.filter("cause_key IS NOT NULL")
    return deduplicate_by_key(
        valid_df,
        ["cause_key"],
        [*nulls_last_order, "cie10_nombre", "gbd_code", "gbd_nombre"],
    )


def _deduplicate_places(candidates: DataFrame) -> DataFrame:
    return aggregate(candidates, *_PLACE_KEY, pais_nombre="min(pais_nombre)")


def _drop_all_unknown_profiles(candidates: DataFrame) -> DataFrame:
    return candidates.filter(
        " OR ".join(f"{column} <> {literal(UNKNOWN)}" for column in _PROFILE_KEY)
    )


def _drop_rows_with_nulls(candidates: DataFrame) -> DataFrame:
    return candidates.dropna()


OBSERVED_DIMENSIONS = {
    "dim_cause": ObservedDimension(
        members.CAUSES,
        key=("cause_key",),
        resolve=_select_most_complete_cause,
        unknown=(NO_CODE, NOT_APPLICABLE, NO_CODE, NOT_APPLICABLE),
        stored_as={
            "cie10_code": fill_null("cie10_code", NO_CODE),
            "cie10_nombre": fill_null("cie10_nombre", NOT_APPLICABLE),
            "gbd_code": fill_null("gbd_code", NO_CODE),
            "gbd_nombre": fill_null("gbd_nombre", NOT_APPLICABLE),
        },
        key_from_stored={
            "cause_key": f"coalesce(nullif(cie10_code, {literal(NO_CODE)}), gbd_code)"
        },
    ),
    "dim_geography": ObservedDimension(
        members.PLACES,
        key=_PLACE_KEY,
        resolve=_deduplicate_places,
        unknown=(NO_CODE, NOT_APPLICABLE, NOT_APPLICABLE, NOT_APPLICABLE),
    ),
    "dim_time": ObservedDimension(
        members.TIMES,
        key=("anio_ocurrencia", "mes_ocurrencia_num"),
        resolve=_drop_rows_with_nulls,
        unknown=(NOT_APPLICABLE, NO_MONTH, UNKNOWN_ID, False),
        stored_as={
            "mes_ocurrencia": month_name("mes_ocurrencia_num"),
            "es_pre_covid": is_pre_covid("anio_ocurrencia"),
        },
    ),
    "dim_registry_profile": ObservedDimension(
        members.REGISTRY_PROFILES,
        key=_PROFILE_KEY,
        resolve=_drop_all_unknown_profiles,
        unknown=(UNKNOWN,) * len(_PROFILE_KEY),
    ),
    "dim_estimate_profile": ObservedDimension(
        members.ESTIMATE_PROFILES,
        key=("medida", "metrica"),
        resolve=_drop_rows_with_nulls,
        unknown=(UNKNOWN, UNKNOWN),
    ),
}


def extract_member_rows(
    source: str,
    staged: DataFrame,
    dimension_names: Iterable[str] = tuple(OBSERVED_DIMENSIONS),
    *passthrough_columns: str,
) -> DataFrame:
    """Select the given dimensions' member columns, plus ``passthrough_columns``, from a staged source."""
    member_exprs = [
        OBSERVED_DIMENSIONS[name].members.get(source, {}) for name in dimension_names
    ]
    return project(
        staged,
        *passthrough_columns,
        **{column: expr for member in member_exprs for column, expr in member.items()},
    )


def get_dimensions_for_source(
    source: str, dimension_names: Collection[str] = tuple(OBSERVED_DIMENSIONS)
) -> list[str]:
    """Return the dimensions in ``dimension_names`` that the source contributes members to."""
    return [
        name for name in dimension_names if source in OBSERVED_DIMENSIONS[name].members
    ]


def split_sets(
    grouping_sets_df: DataFrame, set_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Split a materialized :func:`distinct_grouping_sets` result into one DataFrame per grouping set."""
    return {
        name: grouping_sets_df.filter(f"set_name = {literal(name)}")
        for name in set_names
    }


def _extract_members_by_dimension(
    source: str, staged: DataFrame
) -> dict[str, DataFrame]:
    """Extract a source's members by dimension. The registry is by far the largest, so it is scanned only once."""
    dimension_names = get_dimensions_for_source(source)
    members_df = extract_member_rows(source, staged)
    if source != "registry":
        return dict.fromkeys(dimension_names, members_df)
    grouping_sets = {
        name: list(OBSERVED_DIMENSIONS[name].members[source])
        for name in dimension_names
    }
    return split_sets(
        materialize(distinct_grouping_sets(members_df, grouping_sets)), dimension_names
    )


def build_observed_dimension(
    spark: SparkSession,
    name: str,
    members_by_source: Mapping[str, Mapping[str, DataFrame]],
) -> DataFrame:
    """Union and deduplicate a dimension's members, assign surrogate keys and add the unknown member.

    ``members_by_source`` holds :func:`extract_member_rows` output, keyed by source and then dimension.
    """
    dimension = OBSERVED_DIMENSIONS[name]
    schema = DIMENSIONS[name]
    unknown_member_df = union_by_name(spark, schema, [(UNKNOWN_ID, *dimension.unknown)])
    sources = [source for source in dimension.members if source in members_by_source]
    if not sources:
        return unknown_member_df
    candidates_df = union_sources(
        project(members_by_source[source][name], *dimension.members[source])
        for source in sources
    )
    (id_column,) = get_key_columns(name)
    keyed_df = assign_surrogate_key(
        dimension.resolve(candidates_df.distinct()), id_column, dimension.key
    )
    output_exprs = {
        column: dimension.stored_as.get(column, column) for column in schema.names
    }
    return project(keyed_df, **output_exprs).unionByName(unknown_member_df)


def build_key_lookup(name: str, dimension_df: DataFrame) -> DataFrame:
    """Build the lookup from natural key to surrogate key for an observed dimension."""
    (id_column,) = get_key_columns(name)
    dimension = OBSERVED_DIMENSIONS[name]
    natural_key_exprs = {
        column: dimension.key_from_stored.get(column, column)
        for column in dimension.key
    }
    return project(
        dimension_df.filter(f"{id_column} <> {UNKNOWN_ID}"),
        id_column,
        **natural_key_exprs,
    )


def build_static_dimensions(
    spark: SparkSession, load_time: datetime
) -> dict[str, DataFrame]:
    """Build the age, sex and source dimensions from static reference data."""
    sex_rows = [(sex_id, name, name) for name, sex_id in SEX_IDS.items()]
    publisher_rows = [(*publisher, load_time, None) for publisher in PUBLISHERS]
    sources_df = union_by_name(spark, DIMENSIONS["dim_source"], publisher_rows)
    return {
        "dim_age": union_by_name(spark, DIMENSIONS["dim_age"], AGE_BANDS),
        "dim_sex": union_by_name(spark, DIMENSIONS["dim_sex"], sex_rows),
        "dim_source": with_columns(sources_df, record_hash=record_hash(["source"])),
    }


@lake_job
def build_dimensions(
    lake: Lake, load_time: datetime | None = None, *, staged: Staged | None = None
) -> DataFrame:
    """Rebuild all eight dimensions from the staging layer and return their row counts and ID ranges.

    ``staged`` overrides the lake's staging layer, so that multiple warehouses can share one.
    """
    staged = read_staged(lake) if staged is None else staged
    members_by_source = {
        source: _extract_members_by_dimension(source, df)
        for source, df in staged.items()
    }
    static_dimensions = build_static_dimensions(lake.spark, load_time or utc_now())

    def write_dimension(name: str) -> DataFrame:
        dimension_df = (
            static_dimensions[name].coalesce(1)
            if name in static_dimensions
            else build_observed_dimension(lake.spark, name, members_by_source)
        )
        (id_column,) = get_key_columns(name)
        return aggregate(
            lake.replace(
                get_qualified_table_name(name), dimension_df, declared=DIMENSIONS[name]
            ),
            table_name=literal(name),
            row_count="count(*)",
            distinct_ids=f"count(DISTINCT {id_column})",
            min_id=f"min({id_column})",
            max_id=f"max({id_column})",
        )

    return union_sources(
        map_concurrently(lake.spark, write_dimension, DIMENSIONS).values()
    )
