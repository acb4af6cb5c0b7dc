"""Parsing of portal exports: a preamble of ``Key: value`` lines and notes, a header, then records."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalake.functions.delimited import field_at, split_fields
from vitalake.functions.numbers import number, whole_number
from vitalake.functions.sql import null_unless, literal, is_in
from vitalake.functions.text import is_blank, slug, squeeze
from vitalake.operators.relational import aggregate, project
from vitalake.operators.schema import Schema
from vitalake.operators.sizing import prepare_lookup
from vitalake.sources.raw import INDICATOR_FIELDS, POPULATION_FIELDS, PREAMBLE_COLUMNS


class ExportKind(NamedTuple):
    """An export type's landing folder, header prefix, schema and target raw table."""

    folder: str
    header: str
    fields: Schema
    raw_table: str


INDICATORS = ExportKind(
    "indicators",
    "Indicator Code,Indicator Name,Year",
    INDICATOR_FIELDS,
    "indicator_deaths",
)
POPULATION = ExportKind(
    "population",
    "Year,Age group code,Age group,Sex,Population",
    POPULATION_FIELDS,
    "population_counts",
)
_PARSERS = {"string": str, "int": whole_number, "double": number}


def parse_export_metadata(lines_df: DataFrame, kind: ExportKind) -> DataFrame:
    """Return one row per file with its ``header_line`` (null if missing) and preamble values."""
    is_header = (
        f"startswith(lower({squeeze('line_text')}), {literal(kind.header.lower())})"
    )
    headers_df = aggregate(
        lines_df, "file_path", header_line=f"min({null_unless('line_no', is_header)})"
    )

    after_colon = squeeze("substr(line_text, instr(line_text, ':') + 1)")
    key_values_df = project(
        lines_df.filter("contains(line_text, ':')"),
        "file_path",
        "line_no",
        key=slug("lower(substring_index(line_text, ':', 1))"),
        value=f"""trim(BOTH '" ' FROM {after_colon})""",
    ).filter(f"{is_in('key', PREAMBLE_COLUMNS)} AND value <> ''")
    last_values = {
        key: f"max_by(value, line_no) FILTER (WHERE key = {literal(key)} AND line_no < header_line)"
        for key in PREAMBLE_COLUMNS
    }
    joined_df = headers_df.join(key_values_df, "file_path", "left")
    return aggregate(joined_df, "file_path", "header_line", **last_values)


def parse_export_rows(
    lines_df: DataFrame, metadata_df: DataFrame, kind: ExportKind
) -> DataFrame:
    """Parse the lines after each file's header into typed records, with preamble values as columns."""
    body_df = lines_df.join(prepare_lookup(metadata_df), "file_path").filter(
        f"line_no > header_line AND NOT {is_blank('line_text')}"
    )
    fields_df = project(
        body_df, *PREAMBLE_COLUMNS, "file_path", fields=split_fields("line_text")
    )
    typed_columns = {
        column: _PARSERS[data_type](field_at("fields", position))
        for position, (column, data_type) in enumerate(kind.fields.types.items())
    }
    return project(
        fields_df, *PREAMBLE_COLUMNS, source_file="file_path", **typed_columns
    )
