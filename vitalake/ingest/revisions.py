"""File-level upserts of revised registry files, leaving all other files untouched."""

from pyspark.sql import DataFrame

from vitalake.operators.relational import aggregate, project
from vitalake.operators.sizing import materialize
from vitalake.session import run_concurrently
from vitalake.sources.lake import Lake, lake_job
from vitalake.sources.partitioning import FILE_KEY, colocate_by_file, with_file_key
from vitalake.staging.jobs import REGISTRY_TABLE, restage_files, write_registry
from vitalake.staging.registry import RegistryStager

REPORT_TABLE = "audit.revised_files"
_RAW_TABLE = "raw.registry_deaths"


@lake_job
def store_by_file(lake: Lake, deaths: DataFrame) -> DataFrame:
    """Overwrite the raw registry with ``deaths``, partitioned by source file as revisions require."""
    return lake.replace(
        _RAW_TABLE, with_file_key(colocate_by_file(deaths)), partition_by=[FILE_KEY]
    )


@lake_job
def reload_revised_files(
    lake: Lake, delivered: DataFrame, stager: RegistryStager
) -> DataFrame:
    """Upsert the delivered files into the raw and staging tables.

    Each write overwrites whole partitions, so retrying an interrupted run is idempotent.
    Writes and returns ``audit.revised_files``, with one row per stored file giving the action taken
    and its raw and staged row counts.
    """
    if FILE_KEY not in lake[_RAW_TABLE].columns:
        raise ValueError(
            f"{_RAW_TABLE} is not partitioned by file; write it with store_by_file first"
        )
    counts_before_df, delivered = run_concurrently(
        lake.spark,
        lambda: materialize(
            aggregate(lake[_RAW_TABLE], "source_file", rows_before="count(*)")
        ),
        lambda: materialize(delivered),
    )
    lake.replace_partitions(_RAW_TABLE, with_file_key(delivered), [FILE_KEY])
    if REGISTRY_TABLE in lake and FILE_KEY in lake[REGISTRY_TABLE].columns:
        restage_files(lake, delivered, stager)
    else:
        write_registry(lake, stager.conform(lake[_RAW_TABLE], by_file=True))

    staged_counts_df = aggregate(
        lake[REGISTRY_TABLE],
        "source_file",
        staged_rows="count(*)",
        causes="count(DISTINCT cie10_code)",
    )
    file_stats_df = aggregate(lake[_RAW_TABLE], "source_file", rows_after="count(*)")
    for counts_df in (
        counts_before_df,
        aggregate(delivered, "source_file", arrived="count(*)"),
        staged_counts_df,
    ):
        file_stats_df = file_stats_df.join(counts_df, "source_file", "left")
    report_df = project(
        file_stats_df,
        "source_file",
        action="CASE WHEN arrived IS NULL THEN 'kept' WHEN rows_before IS NULL THEN 'added' "
        "ELSE 'replaced' END",
        rows_before="coalesce(rows_before, 0)",
        rows_after="rows_after",
        staged_rows="coalesce(staged_rows, 0)",
        causes="coalesce(causes, 0)",
    )
    return lake.replace(REPORT_TABLE, report_df)
