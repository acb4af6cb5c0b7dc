"""Helpers for building small tables and comparing results."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession

from vitalake.expected_sql import ExpectedSql
from vitalake.operators.sizing import SMALL_TABLE_BYTES_KEY
from vitalake.session import overridden
from vitalake.sources.raw import RAW_SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LOAD_TIME = datetime(2025, 9, 1, 12, 30)
_ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "array<string>": pyarrow.list_(pyarrow.string()),
}


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from iterables of values keyed by column name."""
    return spark.createDataFrame(
        pyarrow.table({name: list(values) for name, values in columns.items()})
    )


def make_raw_arrow(table_name: str, records: Iterable[dict]) -> pyarrow.Table:
    """Build a raw Arrow table from partial records. Lineage columns get defaults; other missing columns are null."""
    schema = pyarrow.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in RAW_SCHEMAS[table_name].types.items()
    )
    lineage = {"source_file": "file.csv", "ingestion_ts": LOAD_TIME, "anio": 2020}
    records_with_lineage = [
        lineage | {"line_no": line_no} | record
        for line_no, record in enumerate(records, 1)
    ]
    return pyarrow.Table.from_pylist(records_with_lineage, schema)


def make_raw_df(spark: SparkSession, table_name: str, *records: dict) -> DataFrame:
    """Return the result of :func:`make_raw_arrow` as a DataFrame."""
    return spark.createDataFrame(
        make_raw_arrow(table_name, records), RAW_SCHEMAS[table_name].ddl
    )


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files, keyed by relative path, under ``root`` and return the root path."""
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, optionally selecting the given columns or SQL expressions."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as text, with the final operator first."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle exchange in the physical plan of a DataFrame."""
    return re.findall(r"\bExchange (.*)", get_physical_plan(df))


def _to_hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for left, right in zip(extra, missing, strict=True):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"got {left}, wanted {right}"


def force_large_data_plans(spark: SparkSession):
    """Disable the small-table and auto-broadcast thresholds so that large-data plans run on small tables."""
    return overridden(
        spark,
        {SMALL_TABLE_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


class ExpectedResults:
    """Runs the expected SQL in DuckDB over a directory of raw tables, materializing each step only once."""

    def __init__(self, data_dir: str, *sql_dirs: Path) -> None:
        self.sql = ExpectedSql(*sql_dirs)
        self.connection = duckdb.connect()
        self._done: set[str] = set()
        for path in Path(data_dir).glob("*.parquet"):
            self.connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def table(self, name: str) -> str:
        """Materialize the named result and its dependencies as DuckDB tables and return its table name."""
        for step in self.sql.steps(name):
            if step not in self._done:
                self.connection.execute(f"CREATE TABLE {step} AS {self.sql.text(step)}")
                self._done.add(step)
        return name

    def check(self, actual_df: DataFrame, name: str) -> None:
        """Assert that a DataFrame has exactly the columns and rows of the named result."""
        expected = self.connection.sql(f"FROM {self.table(name)}")
        assert actual_df.columns == expected.columns
        assert_same_rows(rows(actual_df), expected.fetchall())

    def select(self, columns: str, name: str) -> list[tuple]:
        """Fetch the given columns or expressions from the named result."""
        return self.connection.sql(
            f"SELECT {columns} FROM {self.table(name)}"
        ).fetchall()
