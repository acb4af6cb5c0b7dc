"""Record deduplication and row id assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalake.functions.sql import Sql
from vitalake.operators.relational import with_columns


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Keep the first row per key, sorting by each ``order_by`` expression ascending with nulls last.

    Spark also applies the rank filter before the shuffle, so each task shuffles one row per
    key regardless of the number of duplicates.
    """
    order_clause = ", ".join(f"{expr} ASC NULLS LAST" for expr in order_by)
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    return with_columns(df, _rank=rank).filter("_rank = 1").drop("_rank")


def with_row_id(df: DataFrame, first_id: int = 0) -> DataFrame:
    """Prepend a unique ``id`` column. Ids are not consecutive, which avoids a shuffle."""
    return df.selectExpr(f"monotonically_increasing_id() + {first_id} AS id", "*")
