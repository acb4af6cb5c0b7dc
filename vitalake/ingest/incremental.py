"""Incremental, append-only ingestion of registry rows for publishers that resend earlier data.

The table is partitioned by a hash bucket of the file's base name, then by load ID. Partition pruning
limits deduplication to buckets with matching file names and lets staging find new loads without
scanning old ones.
"""

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitalake.functions.sql import literal, is_in
from vitalake.functions.text import base_name, record_hash
from vitalake.operators.relational import union_by_name, project
from vitalake.operators.schema import Schema
from vitalake.operators.sizing import (
    prepare_lookup,
    broadcast_if_small,
    is_small,
    materialize,
    materialize_if_large,
)
from vitalake.sources.lake import Lake, lake_job
from vitalake.sources.partitioning import BUCKET, hash_bucket, collect_buckets
from vitalake.sources.raw import RAW_SCHEMAS, REGISTRY_COLUMNS
from vitalake.staging.jobs import REGISTRY_TABLE, restage_files, write_registry
from vitalake.staging.registry import RegistryStager

log = logging.getLogger(__name__)

INCREMENTS_TABLE = "raw.registry_increments"
_STAGED_LOADS_TABLE = "audit.staged_loads"
_LOADS_SCHEMA = Schema(load_id="string", stage_version="string")
_SOURCE_FILE_NAME = base_name("source_file")
_DIGEST = "unhex(record_hash)"


def read_matching_partitions(lake: Lake, df: DataFrame) -> DataFrame | None:
    """Read the increments partitions for the file name buckets in ``df``; ``None`` if none exist."""
    return lake.partitions(
        INCREMENTS_TABLE, BUCKET, collect_buckets(df, _SOURCE_FILE_NAME)
    )


def filter_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows whose ``record_hash`` is not in ``existing_df``.

    Only the hashes are compared at first. A load is usually almost all new rows or almost all
    duplicates, so the smaller set can be broadcast. Full rows are shuffled only if both sets are large.
    """
    incoming_hashes, existing_hashes = (
        project(df, digest=_DIGEST) for df in (incoming_df, existing_df)
    )
    join_condition = F.expr(f"{_DIGEST} = digest")
    seen_hashes = (
        existing_hashes
        if is_small(existing_hashes)
        else materialize_if_large(
            incoming_hashes.join(existing_hashes, "digest", "semi").distinct()
        )
    )
    if not is_small(seen_hashes) and is_small(
        new_hashes := materialize_if_large(
            incoming_hashes.join(seen_hashes, "digest", "anti").distinct()
        )
    ):
        return incoming_df.join(F.broadcast(new_hashes), join_condition, "semi")
    return incoming_df.join(
        broadcast_if_small(seen_hashes.distinct()), join_condition, "anti"
    )


@lake_job
def append_new_rows(lake: Lake, load: DataFrame, load_year: int) -> int:
    """Append raw death records whose content hash is not yet stored and return the appended count.

    The hash covers a row's raw values and its file's base name, so a file resent in another batch
    adds no rows. Duplicates within a single load are preserved. The append is idempotent, even
    when retrying an interrupted run.
    """
    incoming_df = project(
        load,
        *RAW_SCHEMAS["registry_deaths"].names,
        record_hash=record_hash([*REGISTRY_COLUMNS, _SOURCE_FILE_NAME]),
        load_year=literal(load_year),
        load_id=literal(f"load-{uuid.uuid4().hex}"),
        **{BUCKET: hash_bucket(_SOURCE_FILE_NAME)},
    )
    if (existing_df := read_matching_partitions(lake, load)) is not None:
        incoming_df = filter_new_rows(incoming_df, existing_df)
    observation = Observation()
    lake.append(
        INCREMENTS_TABLE,
        incoming_df.observe(observation, F.expr("count(*) AS row_count")),
        [BUCKET, "load_id"],
    )
    log.info("The load of %d appended %d rows", load_year, observation.get["row_count"])
    return observation.get["row_count"]


@lake_job
def stage_new_loads(lake: Lake, stager: RegistryStager) -> int:
    """Bring ``stage.registry`` up to date with the store; returns the number of loads that were new.

    Only the files that those loads added to are staged again. A stage that came from elsewhere is
    replaced. Loads are noted as done last of all, so a run that stops is simply made again.
    """
    increments_df = lake[INCREMENTS_TABLE]
    staged_loads_df = _read_staged_loads(lake)
    pending_ids = [
        load_id
        for (load_id,) in increments_df.select("load_id")
        .subtract(staged_loads_df)
        .collect()
    ]
    if staged_loads_df.isEmpty():
        write_registry(lake, stager.conform(increments_df, by_file=True))
    elif pending_ids:
        files_df = materialize(
            increments_df.filter(is_in("load_id", pending_ids))
            .select("source_file")
            .distinct()
        )
        restage_files(
            lake,
            read_matching_partitions(lake, files_df).join(
                prepare_lookup(files_df), "source_file", "semi"
            ),
            stager,
        )
    version = lake.edition(REGISTRY_TABLE).version
    lake.append(
        _STAGED_LOADS_TABLE,
        union_by_name(
            lake.spark, _LOADS_SCHEMA, [(load_id, version) for load_id in pending_ids]
        ).coalesce(1),
    )
    return len(pending_ids)


def _read_staged_loads(lake: Lake) -> DataFrame:
    """Return the IDs of the loads included in the current version of the staging table."""
    edition = lake.edition(REGISTRY_TABLE)
    audit_df = (
        lake[_STAGED_LOADS_TABLE]
        if _STAGED_LOADS_TABLE in lake
        else union_by_name(lake.spark, _LOADS_SCHEMA)
    )
    return audit_df.filter(
        f"stage_version = {literal(edition and edition.version)}"
    ).select("load_id")
