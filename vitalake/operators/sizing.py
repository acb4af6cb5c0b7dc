"""Size estimation and lineage truncation, used to choose query plans based on data size."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.session import partitioned_write, new_scratch_path, scratch_scope

SMALL_TABLE_BYTES_KEY = "spark.vitalake.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 10 * 1024 * 1024
ROWS_PER_TASK_KEY = "spark.vitalake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the larger of the optimizer's size estimate and the total input size.

    The optimizer assumes a fixed width for string columns, so its estimate alone would be far
    too low for a projection of a table's one large column.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return max(input_bytes, int(plan.stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is known to be small enough for a broadcast or a single task."""
    threshold_bytes = df.sparkSession.conf.get(
        SMALL_TABLE_BYTES_KEY, str(DEFAULT_SMALL_TABLE_BYTES)
    )
    return estimate_size_bytes(df) <= int(threshold_bytes)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed for each to fit in memory, rounded up to a multiple of the core count."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (rows_per_task * cores)))


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to avoid recomputation.

    Unlike a cache, the copy survives executor loss, has a known size, and supports column and
    partition pruning for each reader.
    """
    path = new_scratch_path(df.sparkSession, "table")
    with partitioned_write(df.sparkSession) if partition_by else nullcontext():
        df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_union(first_df: DataFrame, other_dfs: Iterable[DataFrame]) -> DataFrame:
    """:func:`materialize` same-schema DataFrames into one table, one job each to keep plans small."""
    path = new_scratch_path(first_df.sparkSession, "table")
    first_df.write.parquet(path)
    for df in other_dfs:
        df.write.mode("append").parquet(path)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is estimated to be large, to get reliable size statistics.

    An aggregate of a large table is estimated as large regardless of its row count, so it must
    be written out to determine its actual size.
    """
    return df if is_small(df) else materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if the DataFrame is small.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return F.broadcast(df) if is_small(df) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare an aggregate for joining back to its source, broadcasting it if small to avoid a shuffle."""
    return F.broadcast(df) if is_small(df) else broadcast_if_small(materialize(df))
