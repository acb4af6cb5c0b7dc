"""The six fact tables. Foreign keys are always populated; unmatched rows map to the unknown member."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalake import vocabulary
from vitalake.functions.demography import (
    CROSSTAB_SEXES,
    ESTIMATE_SEXES,
    PORTAL_SEXES,
    REGISTRY_SEXES,
    is_additive,
    sex_id,
)
from vitalake.functions.sql import Sql, literal, fill_null
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.sizing import prepare_lookup
from vitalake.session import map_concurrently
from vitalake.sources.lake import Lake, MissingTableError, lake_job
from vitalake.staging.annual import IS_COUNT, IS_RATE
from vitalake.staging.jobs import Staged, read_staged
from vitalake.vocabulary import ALL_AGES, UNKNOWN_ID, Publisher
from vitalake.warehouse.dimensions import OBSERVED_DIMENSIONS, build_key_lookup
from vitalake.warehouse.model import (
    DIMENSION_BY_ID_COLUMN,
    DIMENSIONS,
    FACTS,
    get_qualified_table_name,
    get_key_columns,
    get_primary_measure,
)
from vitalake.warehouse.runs import version_of

type Key = tuple[str, ...]


def _skip_aggregation(keyed: DataFrame, key: Key) -> DataFrame:
    """Return the rows unchanged, since rates and estimates are non-additive."""
    return keyed


def _count_deaths(keyed: DataFrame, key: Key) -> DataFrame:
    return aggregate(keyed, *key, defuncion="count(*)")


def _sum_deaths(keyed: DataFrame, key: Key) -> DataFrame:
    return aggregate(keyed, *key, defunciones="try_sum(defunciones)")


def _merge_counts_and_rates(keyed: DataFrame, key: Key) -> DataFrame:
    """Full outer join annual counts and rates, keeping years that have only one of the two."""
    counts_df = project(keyed.filter(IS_COUNT), *key, "defunciones")
    rates_df = project(keyed.filter(IS_RATE), *key, "tasa_por_100k")
    return counts_df.join(rates_df, list(key), "full")


@dataclass(frozen=True)
class FactLoadSpec:
    """Configuration for loading a fact table from one staged source.

    Attributes:
        source: Name of the staged source.
        publisher: The corresponding member of the source dimension.
        sex: SQL expression for the sex dimension key, if the fact table has one.
        rows: SQL predicate that selects the staged rows to load.
        measure: Computes the fact rows once the dimension keys are resolved.
    """

    source: str
    publisher: Publisher
    sex: Sql = "NULL"
    rows: Sql = "true"
    measure: Callable[[DataFrame, Key], DataFrame] = _skip_aggregation


FACT_LOAD_SPECS = {
    "fact_registry": FactLoadSpec(
        "registry",
        vocabulary.REGISTRY,
        sex_id("sexo", REGISTRY_SEXES),
        measure=_count_deaths,
    ),
    "fact_crosstab": FactLoadSpec(
        "crosstab",
        vocabulary.CROSSTABS,
        sex_id("sexo", CROSSTAB_SEXES),
        measure=_sum_deaths,
    ),
    "fact_estimates": FactLoadSpec(
        "estimates", vocabulary.ESTIMATES, sex_id("sexo", ESTIMATE_SEXES)
    ),
    "fact_annual": FactLoadSpec(
        "annual", vocabulary.MINISTRY, measure=_merge_counts_and_rates
    ),
    "fact_indicators": FactLoadSpec(
        "indicators",
        vocabulary.PORTAL,
        sex_id("sex", PORTAL_SEXES),
        f"id_etario = {ALL_AGES.id}",
    ),
    "fact_population": FactLoadSpec(
        "population",
        vocabulary.PORTAL,
        sex_id("sex", PORTAL_SEXES),
        is_additive("sex", "id_etario", PORTAL_SEXES),
    ),
}


def get_observed_dimension_names(fact_name: str) -> list[str]:
    """Return the dimensions for which a fact table needs a surrogate key lookup."""
    return [
        name
        for name in map(DIMENSION_BY_ID_COLUMN.get, get_key_columns(fact_name))
        if name in OBSERVED_DIMENSIONS
    ]


def load_fact(
    fact_name: str, staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a fact table's rows from its staged source.

    Surrogate keys are looked up before any aggregation, so that only integers are shuffled.
    """
    spec = FACT_LOAD_SPECS[fact_name]
    dimension_names = get_observed_dimension_names(fact_name)
    natural_key_exprs = {
        column: OBSERVED_DIMENSIONS[name].members[spec.source][column]
        for name in dimension_names
        for column in OBSERVED_DIMENSIONS[name].key
    }
    df = with_columns(staged.filter(spec.rows), **natural_key_exprs)
    for name in dimension_names:
        df = df.join(
            prepare_lookup(build_key_lookup(name, dimensions[name])),
            [*OBSERVED_DIMENSIONS[name].key],
            "left",
        )
    foreign_key_exprs = {
        column: fill_null(column, UNKNOWN_ID)
        for name in dimension_names
        for column in get_key_columns(name)
    }
    keyed_df = with_columns(
        df,
        **foreign_key_exprs,
        id_source=literal(spec.publisher.id),
        id_genero=spec.sex,
    )
    return FACTS[fact_name].select(spec.measure(keyed_df, get_key_columns(fact_name)))


@lake_job
def build_facts(lake: Lake, *, staged: Staged | None = None) -> DataFrame:
    """Rebuild the fact table of each staged source and return control totals for the written tables.

    ``staged`` overrides the lake's staging layer; pass the same data the dimensions were built from.

    Raises:
        MissingTableError: If a dimension is missing or no source is staged. Raised before any write.
    """
    dimensions = {name: lake[get_qualified_table_name(name)] for name in DIMENSIONS}
    staged = read_staged(lake) if staged is None else staged
    dimensions_version = version_of(lake, DIMENSIONS)
    if not staged:
        raise MissingTableError(f"Nothing is staged in {lake.root}")

    def write_fact(fact_name: str) -> DataFrame:
        fact_df = load_fact(
            fact_name, staged[FACT_LOAD_SPECS[fact_name].source], dimensions
        )
        has_cause = "id_causa" in get_key_columns(fact_name)
        return aggregate(
            lake.replace(
                get_qualified_table_name(fact_name),
                fact_df,
                declared=FACTS[fact_name],
                based_on=dimensions_version,
            ),
            table_name=literal(fact_name),
            row_count="count(*)",
            measure_total=f"sum(double({get_primary_measure(fact_name)}))",
            unknown_time_rows=f"count_if(id_tiempo = {UNKNOWN_ID})",
            unknown_cause_rows=(
                f"count_if(id_causa = {UNKNOWN_ID})" if has_cause else "bigint(NULL)"
            ),
        )

    fact_names = [
        fact_name
        for fact_name, spec in FACT_LOAD_SPECS.items()
        if spec.source in staged
    ]
    return union_sources(map_concurrently(lake.spark, write_fact, fact_names).values())
