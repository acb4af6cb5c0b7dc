"""Order-dependent operators that avoid processing an unbounded group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sql import null_unless
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import (
    prepare_lookup,
    is_small,
    materialize,
    materialize_if_large,
)

CHUNK_ROWS = 10_000


def forward_fill(
    df: DataFrame, column: str, *, within: str, order: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Fill nulls in ``column`` with the previous non-null value in the same group.

    ``order`` must be an integer column that is unique within a group. Large inputs are filled in
    chunks of ``chunk_rows`` positions, each seeded with the last non-null value of the preceding chunks.
    """

    def last_non_null(partition_by: str) -> str:
        window = (
            f"PARTITION BY {partition_by} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
        )
        return f"last({column}, true) OVER ({window})"

    df = materialize_if_large(df)
    if is_small(df):
        return with_columns(df, **{column: last_non_null(within)})

    chunked_df = with_columns(df, _chunk=f"{order} DIV {chunk_rows}")
    last_value = f"max_by({column}, {null_unless(order, f'{column} IS NOT NULL')})"
    chunk_last_values = aggregate(chunked_df, within, "_chunk", _end=last_value)
    preceding_window = f"PARTITION BY {within} ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seeds = project(
        chunk_last_values,
        within,
        "_chunk",
        _seed=f"last(_end, true) OVER ({preceding_window})",
    )
    seeded_df = chunked_df.join(prepare_lookup(seeds), [within, "_chunk"], "left")
    filled_df = with_columns(
        seeded_df, **{column: f"coalesce({last_non_null(f'{within}, _chunk')}, _seed)"}
    )
    return filled_df.selectExpr(*df.columns)


def assign_surrogate_key(
    df: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids starting at 1, ordered by a unique key.

    Large inputs are range-partitioned, numbered within each partition and offset by the row count of
    the preceding partitions. Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    df = materialize_if_large(df)
    if is_small(df):
        sorted_df = df.coalesce(1).sortWithinPartitions(*order)
        return with_columns(
            sorted_df, **{id_column: "int(monotonically_increasing_id()) + 1"}
        )

    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    partition_stats = aggregate(
        indexed_df, "_range", size="count(*)", start="min(_place)"
    )
    offsets = project(
        partition_stats,
        "_range",
        _shift="sum(size) OVER (ORDER BY _range) - size - start + 1",
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    joined_df = indexed_df.join(F.broadcast(offsets), "_range")
    return project(joined_df, *df.columns, **{id_column: "int(_place + _shift)"})
