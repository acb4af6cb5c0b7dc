"""Table schema declarations and helpers to validate and conform DataFrames against them."""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalake.functions.sql import identifier
from vitalake.functions.text import slugify_constant


class Schema:
    """Ordered column names and their Spark SQL types. Does not require a SparkSession."""

    def __init__(self, /, **types: str) -> None:
        self.types = types
        self.names = tuple(types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{identifier(name)} {dtype}" for name, dtype in self.types.items()
        )

    def without(self, *names: str) -> "Schema":
        """Return a copy of the schema without the given columns."""
        return Schema(
            **{name: dtype for name, dtype in self.types.items() if name not in names}
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order, without casting."""
        return df.selectExpr(*map(identifier, self.names))


@dataclass(frozen=True)
class SchemaReport:
    """Differences between actual and declared schemas. Column order never fails validation."""

    missing: tuple[str, ...]
    mistyped: tuple[str, ...]
    extra: tuple[str, ...]
    in_order: bool

    def passed(self, strict: bool = True) -> bool:
        """Return whether the schemas match. Missing columns are allowed if ``strict`` is false."""
        return not (self.mistyped or self.extra or (strict and self.missing))


def check_schema(df: DataFrame, schema: Schema) -> SchemaReport:
    """Compare a DataFrame's columns with the declared schema, without reading any data."""
    actual_types = dict(df.dtypes)
    common_columns = [name for name in schema.names if name in actual_types]
    return SchemaReport(
        missing=tuple(name for name in schema.names if name not in actual_types),
        mistyped=tuple(
            name for name in common_columns if actual_types[name] != schema.types[name]
        ),
        extra=tuple(name for name in actual_types if name not in schema.types),
        in_order=common_columns
        == [name for name in actual_types if name in schema.types],
    )


def conform_columns(
    df: DataFrame, schema: Schema, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns, add missing ones as typed nulls and select them in schema order.

    If several columns map to the same name, the first is used.
    """
    source_columns: dict[str, str] = {}
    for column in df.columns:
        source_columns.setdefault(
            (renames or {}).get(column, column), identifier(column)
        )
    return df.selectExpr(
        *(
            f"{source_columns.get(name, f'CAST(NULL AS {dtype})')} AS {identifier(name)}"
            for name, dtype in schema.types.items()
        )
    )


def sanitize_column_names(headers: list[str]) -> list[str]:
    """Convert headers to unique ASCII snake_case names, portable across table formats and databases."""
    names: list[str] = []
    for position, header in enumerate(headers):
        normalized = unicodedata.normalize("NFKD", header)
        name = slugify_constant(
            "".join(char for char in normalized if not unicodedata.combining(char))
        )
        if not name[:1].isalpha():
            name = f"column_{name or position}"
        while name in names:
            name = f"{name}_{position}"
        names.append(name)
    return names
