"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitalake.functions.sql import Sql, identifier
from vitalake.llm.batches import iter_text_batches
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import is_small

TextAnnotator = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray | list]]

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
TEXT_BATCH_BYTES = 1 << 20
ROWS_PER_SALT = 256
_MAX_SALTED_KEYS = 1024
_MAX_SALTS = 4096
_RANGE_JOIN_BIN_SIZE = 4096


def pack_payload(df: DataFrame, /, **extra_cols: Sql | Column) -> DataFrame:
    """Pack all columns into a ``payload`` struct and add ``extra_cols`` without name collisions."""
    columns = (
        F.expr(value) if isinstance(value, str) else value
        for value in extra_cols.values()
    )
    return df.select(F.struct("*"), *columns).toDF("payload", *extra_cols)


def unpack_payload(df: DataFrame, /, **result_cols: Sql) -> DataFrame:
    """Undo :func:`pack_payload` and add ``result_cols``, replacing same-named payload columns in place."""
    columns = {}
    for name in df.schema["payload"].dataType.names:
        columns[name.lower() if name.lower() in result_cols else name] = (
            f"payload.{identifier(name)}"
        )
    return project(df, **columns | result_cols)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about :data:`ARROW_BATCH_BYTES`, unless the session already sets a limit.

    By default, document batches reach tens of megabytes, and each task holds several copies
    in off-heap memory, which cannot spill to disk.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def annotate(
    docs: DataFrame,
    annotator: TextAnnotator,
    schema: pa.Schema,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``annotator`` to arrays of complete texts.

    Each call receives about ``batch_bytes`` of text, regardless of Spark's batch size.
    """

    def annotate_batch(texts: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_pydict(annotator(texts), schema).to_struct_array()

    @F.arrow_udf(from_arrow_schema(schema))
    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(annotate_batch, iter_text_batches(texts, batch_bytes))

    configure_arrow_batch_size(docs.sparkSession)
    packed = pack_payload(docs, measured=annotate_texts(F.col("text").cast("string")))
    return unpack_payload(packed, **{name: f"measured.{name}" for name in schema.names})


def join_salted(
    df: DataFrame, summary: DataFrame, key: str, *, rows_per_key: Sql, spread: Sql
) -> DataFrame:
    """Join ``df`` to a materialized ``summary`` with one row per key, salting skewed keys.

    ``rows_per_key`` reads each key's row count from ``summary``. The 1,024 most frequent keys are
    salted by a hash of ``spread``, and their summary rows are replicated for each salt. Any other
    key accounts for less than 0.1% of the rows.
    """
    salt_counts = project(
        summary,
        key,
        _salts=f"least(ceil({rows_per_key} / {ROWS_PER_SALT}), {_MAX_SALTS})",
    )
    skewed_keys = F.broadcast(
        salt_counts.where("_salts > 1")
        .orderBy(F.desc("_salts"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = "coalesce(_salts, 1)"
    salted = project(
        df.join(skewed_keys, key, "left"),
        *df.columns,
        _salt=f"pmod(xxhash64({spread}), {num_salts})",
    )
    replicated = project(
        summary.join(skewed_keys, key, "left"),
        *summary.columns,
        _salt=f"explode(sequence(0, {num_salts} - 1))",
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def join_broadcast_or_salted(
    df: DataFrame, summary: DataFrame, key: str, *, rows_per_key: Sql, spread: Sql
) -> DataFrame:
    """Join on a typically low-cardinality key: broadcast ``summary`` if small, else use :func:`join_salted`."""
    if is_small(summary):
        return df.join(F.broadcast(summary), key)
    return join_salted(df, summary, key, rows_per_key=rows_per_key, spread=spread)


def hash_range_bucket(hash_expr: Sql) -> Sql:
    """Map a 64-bit hash to one of 4,096 ordered, equal-width buckets, as a chunk for :func:`with_exclusive_cumsum`."""
    return f"shiftright({hash_expr}, 52)"


def with_exclusive_cumsum(
    df: DataFrame, output_col: str, value: Sql, *, within: str, chunk: Sql, order: Sql
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each non-null group, excluding the current row.

    Rows are ordered by ``chunk``, then ``order``. To avoid sending a whole group to one task, each
    chunk is summed independently and offset by the totals of the preceding chunks.
    """
    chunked = with_columns(df, _chunk=chunk)
    totals = aggregate(chunked, within, "_chunk", total=f"sum({value})")
    chunk_offset = f"sum(total) OVER (PARTITION BY {within} ORDER BY _chunk) - total"
    with_offsets = chunked.join(
        project(totals, within, "_chunk", _shift=chunk_offset), [within, "_chunk"]
    )
    running_sum = f"sum({value}) OVER (PARTITION BY {within}, _chunk ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return project(
        with_offsets, *df.columns, **{output_col: f"_shift + {running_sum} - {value}"}
    )


def join_intervals(
    points: DataFrame, intervals: DataFrame, point_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Range-join each row to the interval ``[low, high)`` containing its integer ``point_col``, if any.

    Both sides are split into fixed-width bins, so a long interval is distributed across tasks.
    """
    bins_expr = f"explode(sequence(low DIV {_RANGE_JOIN_BIN_SIZE}, (high - 1) DIV {_RANGE_JOIN_BIN_SIZE}))"
    binned_intervals = with_columns(intervals.where("high > low"), _cell=bins_expr)
    joined = with_columns(points, _cell=f"{point_col} DIV {_RANGE_JOIN_BIN_SIZE}").join(
        binned_intervals, [*within, "_cell"]
    )
    return joined.where(f"{point_col} >= low AND {point_col} < high").drop(
        "_cell", "low", "high"
    )
