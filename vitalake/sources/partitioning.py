"""Partitioning for the registry tables, so that each delivery can be processed independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sql import Sql, identifier
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import (
    broadcast_if_small,
    is_small,
    materialize,
    estimate_task_count,
)
from vitalake.session import MAX_OPEN_FILES

FILE_KEY = "file_key"
BUCKET = "bucket"
TASK = "task"
_NUM_BUCKETS = 4096


def with_file_key(df: DataFrame) -> DataFrame:
    """Add a partition key that hashes ``source_file`` into a safe directory name.

    The key is non-nullable, which saves the writer from copying each row.
    """
    return with_columns(df, **{FILE_KEY: "concat_ws('', 'f', md5(source_file))"})


def repartition_evenly_by_file(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Repartition into partitions of even, bounded size with few source files each, identified by ``TASK``.

    Each file gets a contiguous range of offsets, and each row is hashed into its file's range by
    ``key_columns``. Grouping by ``TASK``, ``source_file`` and ``key_columns`` then needs no further
    shuffle. The unpartitioned window only processes one row per file.
    """
    if is_small(df.select("source_file")):
        return with_columns(df, **{TASK: "0"}).repartition("source_file")
    file_counts_df = materialize(aggregate(df, "source_file", file_rows="count(*)"))
    num_rows = (
        aggregate(file_counts_df, total="coalesce(sum(file_rows), 1)").first().total
    )
    num_tasks = estimate_task_count(df.sparkSession, num_rows)
    start_offset = "sum(file_rows) OVER (ORDER BY source_file) - file_rows"
    file_ranges_df = project(
        file_counts_df, "file_rows", file_name="source_file", file_start=start_offset
    )
    joined_df = df.join(
        broadcast_if_small(file_ranges_df), F.expr("source_file <=> file_name"), "left"
    )
    offset = f"coalesce(file_start + pmod(xxhash64({', '.join(map(identifier, key_columns))}), file_rows), 0)"
    keyed_df = project(
        joined_df,
        *map(identifier, df.columns),
        **{TASK: f"int({offset} * {num_tasks} DIV {num_rows})"},
    )
    return keyed_df.repartitionById(num_tasks, TASK)


def colocate_by_file(df: DataFrame) -> DataFrame:
    """Colocate rows by source file so that tasks do not each write a small file to every partition.

    The shuffle is skipped if the rows are already colocated, as they are in a stored delivery.
    """
    partition_files_df = project(
        df, "source_file", split="spark_partition_id()"
    ).distinct()
    over_limit_df = aggregate(partition_files_df, "split", files="count(*)").filter(
        f"files > {MAX_OPEN_FILES}"
    )
    return (
        df
        if over_limit_df.isEmpty()
        else repartition_evenly_by_file(df, df.columns).drop(TASK)
    )


def hash_bucket(key: Sql) -> Sql:
    """Hash a key to a bucket ID. The bucket count is small enough for a job to list the ones it needs."""
    return f"int(pmod(xxhash64({key}), {_NUM_BUCKETS}))"


def collect_buckets(df: DataFrame, key: Sql) -> list[int]:
    """Return the sorted, distinct :func:`hash_bucket` values of ``key`` in ``df``."""
    return sorted(
        bucket
        for (bucket,) in project(df, bucket=hash_bucket(key)).distinct().collect()
    )
