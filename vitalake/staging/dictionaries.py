"""Parsers for the registry's two headerless data dictionaries: variable codes and cause descriptions."""

from pyspark.sql import DataFrame

from vitalake.functions.causes import ICD_CODE_PATTERN
from vitalake.functions.sql import literal, is_in
from vitalake.functions.text import base_name, matches, trim_to_null
from vitalake.operators.ordering import forward_fill
from vitalake.operators.relational import aggregate, project
from vitalake.sources.raw import CAUSES_FILE, VARIABLES_FILE

# Values in the first or second cell that identify a title row.
_FIRST_CELL_TITLES = ("Valor", "Valores de las variables defunciones")
_SECOND_CELL_TITLE = "Código"
# Later file versions take precedence, then later lines within a file.
_RECENCY_ORDER = "struct(source_file, line_no)"


def _extract_cells(lines: DataFrame, file_name: str, *column_names: str) -> DataFrame:
    file_lines = lines.filter(f"{base_name('source_file')} = {literal(file_name)}")
    cells = {
        name: trim_to_null(f"c{position}") for position, name in enumerate(column_names)
    }
    return project(file_lines, "source_file", "line_no", **cells)


def parse_block_dictionary(lines: DataFrame) -> DataFrame:
    """Return the latest ``etiqueta`` for each ``variable`` and ``codigo``.

    The variable name appears only on the first line of its block, so it is forward-filled.
    Title rows can recur in the middle of a block and are dropped first.
    """
    cells = _extract_cells(lines, VARIABLES_FILE, "variable", "codigo", "etiqueta")
    is_title = f"{is_in('variable', _FIRST_CELL_TITLES)} OR codigo = {literal(_SECOND_CELL_TITLE)}"
    data_rows = cells.filter(f"({is_title}) IS NOT TRUE")
    filled = forward_fill(data_rows, "variable", within="source_file", order="line_no")
    entries = filled.filter(
        "variable IS NOT NULL AND codigo IS NOT NULL AND etiqueta IS NOT NULL"
    )
    return aggregate(
        entries, "variable", "codigo", etiqueta=f"max_by(etiqueta, {_RECENCY_ORDER})"
    )


def parse_cause_descriptions(lines: DataFrame) -> DataFrame:
    """Return the latest ``cie10_nombre`` for each well-formed ``cie10_code`` (at most 96,200 rows)."""
    cells = _extract_cells(lines, CAUSES_FILE, "cie10_code", "cie10_nombre")
    entries = cells.filter(
        f"{matches('cie10_code', ICD_CODE_PATTERN)} AND cie10_nombre IS NOT NULL"
    )
    return aggregate(
        entries, "cie10_code", cie10_nombre=f"max_by(cie10_nombre, {_RECENCY_ORDER})"
    )
