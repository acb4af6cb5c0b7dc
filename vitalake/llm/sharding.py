"""Sharding by best-fit decreasing bin packing, for groups of rows that must be co-located.

Groups of equal size are interchangeable, so packing is planned on a size histogram. The groups are
never collected to the driver: each is ranked within its size and joined to the plan to get its shard.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.functions.sql import Sql, identifier
from vitalake.llm.frames import (
    pack_payload,
    hash_range_bucket,
    join_intervals,
    join_salted,
    unpack_payload,
    with_exclusive_cumsum,
)
from vitalake.llm.trees import AVLTree
from vitalake.operators.relational import aggregate, project
from vitalake.operators.sizing import materialize, materialize_with_cleanup
from vitalake.session import partitioned_write

Histogram = Sequence[tuple[int, int]]

# Sizes are rounded up to this many significant bits, adding less than 0.05%. This keeps the
# histogram under 110,000 rows regardless of the number of groups.
_SIZE_BITS = 12


class ShardRange(NamedTuple):
    """The shard assignment for groups of a given size with rank in ``[low, high)``."""

    size: int
    low: int
    high: int
    shard: int


def assign_shards(
    df: DataFrame,
    group_col: str,
    size_col: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` column, co-locating rows with the same ``group_col`` value.

    Pass either ``capacity``, in units of ``size_col``, to pack into few shards, or a number of
    ``shards``, to balance their sizes using the smallest capacity that fits. A group that exceeds
    the capacity gets its own shard. With too few groups, the last shards are unused.

    Null keys form one group, and null or negative sizes count as 0. Duplicate rows are each
    counted. Groups of equal size are ordered by hash, so results are deterministic. Empty input
    gives empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    keyed_df = pack_payload(
        df,
        unit=f"struct({identifier(group_col)})",
        size=f"greatest(bigint({identifier(size_col)}), 0)",
    )

    def assign_groups() -> DataFrame:
        totals_df = aggregate(
            keyed_df, "unit", total="greatest(sum(size), 1)", members="count(*)"
        )
        groups_df = materialize(
            project(totals_df, "unit", "members", size=_round_up_size("total"))
        )
        histogram = [tuple(row) for row in groups_df.groupBy("size").count().collect()]
        ranges = (
            best_fit_decreasing(histogram, capacity)
            if capacity
            else pack_into_shards(histogram, shards)
        )
        schema = pa.schema(dict.fromkeys(ShardRange._fields, pa.int64()))
        plan_df = df.sparkSession.createDataFrame(
            pa.Table.from_pylist([r._asdict() for r in ranges], schema)
        )
        ranked_df = with_exclusive_cumsum(
            groups_df,
            "rank",
            "1",
            within="size",
            chunk=hash_range_bucket("xxhash64(unit)"),
            order="unit",
        )
        return join_intervals(ranked_df, plan_df, "rank", ["size"]).select(
            "unit", "members", "shard"
        )

    assignments_df = materialize_with_cleanup(df.sparkSession, assign_groups)
    sharded_df = join_salted(
        keyed_df,
        assignments_df,
        "unit",
        rows_per_key="members",
        spread="string(payload)",
    )
    return unpack_payload(sharded_df, shard="int(shard)")


def assign_slots(
    sharded_df: DataFrame, key: str = "doc_id", *, seed: int = 0
) -> DataFrame:
    """Add a contiguous, zero-based ``slot`` within each shard, ordered by a seeded hash of ``key``.

    Rows with the same key, including null, get consecutive slots.
    """
    hashed_df = pack_payload(
        sharded_df, shard="shard", draw=f"xxhash64({seed}, {identifier(key)})"
    )
    order = "draw, xxhash64(string(payload))"
    return unpack_payload(
        with_exclusive_cumsum(
            hashed_df,
            "slot",
            "1",
            within="shard",
            chunk=hash_range_bucket("draw"),
            order=order,
        ),
        slot="slot",
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot across files in name order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with partitioned_write(df.sparkSession, open_files=0):
        sorted_df.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardRange]:
    """Pack groups from a (size, count) histogram, largest first, each into the fullest shard that fits it.

    A shard that receives a group remains the best fit for that size until it runs out of space,
    so all groups of that size that fit are assigned in one step.
    """
    open_shards, n_shards, ranges = AVLTree(), 0, []
    for size, count in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_assigned < count:
            free_space, shard = open_shards.pop_at_least((size,)) or (
                max(capacity, size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_to_assign = min(count - n_assigned, free_space // size)
            ranges.append(ShardRange(size, n_assigned, n_assigned + n_to_assign, shard))
            open_shards.add((free_space - n_to_assign * size, shard))
            n_assigned += n_to_assign
    return ranges


def pack_into_shards(histogram: Histogram, shards: int) -> list[ShardRange]:
    """Run :func:`best_fit_decreasing` at the smallest capacity (within 0.01%) that needs at most ``shards``."""

    def try_pack(capacity: int) -> list[ShardRange] | None:
        ranges = best_fit_decreasing(histogram, capacity)
        return ranges if all(r.shard < shards for r in ranges) else None

    lower_bound = _mean_shard_load(histogram, shards) - 1
    step = tolerance = max(1, lower_bound // 10_000)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (ranges := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = ranges
    return best


def _mean_shard_load(histogram: Histogram, shards: int) -> int:
    """Return the mean shard load, rounded up, excluding groups that exceed it and get their own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return -(-total // shards)


def _round_up_size(size: Sql) -> Sql:
    dropped_bits = f"greatest(length(bin({size})) - {_SIZE_BITS}, 0)"
    return f"shiftleft(shiftright({size} - 1, {dropped_bits}) + 1, {dropped_bits})"
