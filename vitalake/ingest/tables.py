"""Parsing of source CSV lines into raw rows, before the load timestamp is added."""

from pyspark.sql import DataFrame

from vitalake.functions.dates import year_from_file_name
from vitalake.functions.delimited import split_fields
from vitalake.functions.sql import Sql, null_unless, literal
from vitalake.functions.text import base_name, fold_accents, squeeze, regex_replace
from vitalake.operators.relational import with_columns, project
from vitalake.sources.csvfiles import by_name, by_position, records
from vitalake.sources.raw import (
    CAUSES_FILE,
    CROSSTAB_COLUMNS,
    ESTIMATE_COLUMNS,
    REGISTRY_COLUMNS,
)

CROSSTAB_SEPARATOR = ";"
IS_CAUSES_FILE = f"{base_name('source_file')} = {literal(CAUSES_FILE)}"


def registry_column_name(header: Sql) -> Sql:
    """Normalize a registry header: ``Añoocu`` and ``AÑOOCU`` both become ``anoocu``."""
    return f"replace(lower({squeeze(header)}), 'ñ', 'n')"


def crosstab_column_name(header: Sql) -> Sql:
    """Convert a header to a storage-safe column name: ``85 y más`` becomes ``edad_85_y_mas``."""
    normalized = f"replace({fold_accents(f'lower({squeeze(header)})')}, ' ', '_')"
    return regex_replace(normalized, r"\A(?=[0-9])", "edad_")


def parse_registry_rows(lines_df: DataFrame) -> DataFrame:
    """Parse death records from yearly files whose columns may be reordered, missing or cased differently."""
    aligned_df = by_name(lines_df, REGISTRY_COLUMNS, registry_column_name)
    return with_columns(
        aligned_df,
        anio=year_from_file_name("file_path", ".csv"),
        source_file="file_path",
    )


def parse_crosstab_rows(lines_df: DataFrame) -> DataFrame:
    """Parse crosstab rows from any header layout, aligning age columns by name."""
    aligned_df = by_name(
        lines_df, CROSSTAB_COLUMNS, crosstab_column_name, CROSSTAB_SEPARATOR
    )
    return with_columns(aligned_df, source_file="file_path")


def parse_estimate_rows(lines_df: DataFrame) -> DataFrame:
    """Parse estimate rows by position, since their column order is fixed."""
    return by_position(records(lines_df), ESTIMATE_COLUMNS, "file_path AS source_file")


def parse_dictionary_rows(lines_df: DataFrame) -> DataFrame:
    """Parse headerless dictionary files into cells, keeping the line numbers needed to identify blocks."""
    fields_df = project(
        lines_df.filter("line_text <> ''"),
        "line_no",
        source_file="file_path",
        fields=split_fields("line_text"),
    )
    cells_df = by_position(fields_df, ("c0", "c1", "c2"), "source_file", "line_no")
    return with_columns(cells_df, c2=null_unless("c2", f"NOT ({IS_CAUSES_FILE})"))
