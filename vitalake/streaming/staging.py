"""Streaming ingestion of registry deliveries into staging, with deduplication across deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalake.functions.sql import literal
from vitalake.operators.records import deduplicate_by_key
from vitalake.operators.relational import with_columns, project, union_sources
from vitalake.sources.lake import Lake, lake_job
from vitalake.sources.partitioning import (
    BUCKET,
    TASK,
    hash_bucket,
    collect_buckets,
    repartition_evenly_by_file,
)
from vitalake.staging.registry import (
    RegistryStager,
    build_fingerprint_expr,
    pack_codes,
    unpack_codes,
)
from vitalake.streaming.inbox import Inbox

TABLE = "stage.registry_stream"


def read_previously_staged_deaths(
    lake: Lake, deaths: DataFrame, batch: int
) -> DataFrame | None:
    """Read earlier batches' rows from the partitions, if any, of the source files in ``deaths``."""
    existing_df = lake.partitions(TABLE, BUCKET, collect_buckets(deaths, "source_file"))
    return None if existing_df is None else existing_df.filter(f"batch < {batch}")


def get_new_deaths(parsed_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return deduplicated death records that are not in ``existing_df``, with a ``fingerprint`` column.

    A single shuffle of narrow rows deduplicates within and across batches and clusters the result by file.
    """
    incoming_df = pack_codes(
        with_columns(
            parsed_df,
            fingerprint=build_fingerprint_expr(parsed_df.columns),
            is_offered="true",
        )
    )
    existing_keys_df = (
        None
        if existing_df is None
        else project(existing_df, "source_file", "fingerprint", is_offered="false")
    )
    repartitioned_df = repartition_evenly_by_file(
        union_sources([incoming_df, existing_keys_df]), ["fingerprint"]
    )
    deduplicated_df = deduplicate_by_key(
        repartitioned_df, ["fingerprint", "source_file", TASK], ["is_offered"]
    )
    return unpack_codes(deduplicated_df.filter("is_offered").drop("is_offered", TASK))


@lake_job
def store_batch(
    lake: Lake, stager: RegistryStager, deaths: DataFrame, batch: int
) -> None:
    """Write death records not staged by an earlier batch to this batch's partitions.

    Replays are idempotent: they read the same earlier batches and overwrite their partitions with the same rows.
    """
    new_deaths_df = get_new_deaths(
        stager.parse(deaths), read_previously_staged_deaths(lake, deaths, batch)
    )
    staged_df = stager.complete(new_deaths_df, "fingerprint")
    output_df = with_columns(
        staged_df, **{BUCKET: hash_bucket("source_file")}, batch=literal(batch)
    )
    lake.replace_partitions(TABLE, output_df, [BUCKET, "batch"])


def start_registry_stage(
    lake: Lake, inbox: Inbox, stager: RegistryStager
) -> StreamingQuery:
    """Start or resume appending to ``stage.registry_stream``.

    A repeat may arrive years later, so a state store would have to hold every death forever. The
    stored table serves as the state instead. A batch reads only the fingerprints stored for its own
    files, so its cost does not grow with the table.
    """

    def write_batch(deaths: DataFrame, batch: int) -> None:
        store_batch(lake, stager, deaths, batch)

    return inbox.feed(lake, TABLE, inbox.deaths(lake.spark), "append", write_batch)


def read_streamed_registry(lake: Lake) -> DataFrame:
    """Read the death records staged so far, without the job's metadata columns."""
    return lake[TABLE].drop("fingerprint", BUCKET, "batch")
