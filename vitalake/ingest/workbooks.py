"""Conversion of indented workbook reports from cells to crosstab CSV files, with reconciliation.

In a report, each cause code is on its own row, followed by the rows for each sex. These blocks
are interleaved with totals, subtotals and repeated page headers.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalake.functions.delimited import join_fields
from vitalake.functions.numbers import number, truncate_to_bigint
from vitalake.functions.sql import Sql, literal, is_in
from vitalake.functions.text import base_name, matches, slug, squeeze, regex_replace
from vitalake.ingest.tables import CROSSTAB_SEPARATOR
from vitalake.operators.ordering import forward_fill
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)
from vitalake.operators.sizing import prepare_lookup, materialize
from vitalake.session import run_concurrently
from vitalake.sources.csvfiles import records
from vitalake.sources.filesystem import exists
from vitalake.sources.lake import Lake
from vitalake.sources.textfiles import read_lines, write_csv_files
from vitalake.staging.crosstab import FILE_SUFFIX

log = logging.getLogger(__name__)

# Zero-based row and column indices of the report layout.
_UPPER_HEADER_ROW = 4
_LOWER_HEADER_ROW = 5
_FIRST_DATA_ROW = 6
_CODE_COLUMN = 0
_SEX_COLUMN = 1
_FIRST_AGE_COLUMN = 3

_DOT_LEADER_PATTERN = "[.…]{2,}"
_HYPHENATION_PATTERN = " *[-–] *"
_AGE_LABEL_PATTERN = "[0-9]|[0-9]+ ?a ?[0-9]+|(?i:menores de 1)"
_NON_AGE_LABELS = ("", "total", "grupos de edad")
# Cause code formats: 044, 005 y 006, U07, U00-12, U00-U85, 1.01 and 95A.
_BLOCK_START_PATTERN = r"[0-9]{3}( y [0-9]{3})?|[A-Z][0-9]{2}(-[A-Z]?[0-9]{2})?|[0-9]\.[0-9]{2}|[0-9]{2}[A-Z]"
# Matches lowercased page headers, totals and subtotals.
_BLOCK_END_PATTERN = "(?s:.*c[oó]digo.*)|total|hombres|mujeres|[0-9]{2,3}-[0-9]{2,3}"
_SEXES = ("hombres", "mujeres")

# Keep the year at the end of the file name, where staging expects it; the hash prevents collisions.
_FILE_STEM = slug(regex_replace(base_name("workbook"), r"\.[^.]*\z"))
_FILE_PATH = f"concat(left(md5(workbook), 16), '_', right({_FILE_STEM}, 100), {literal(FILE_SUFFIX)})"


def _clean_cell(cell: Sql) -> Sql:
    """Remove dot leaders and normalize whitespace. Most cells are plain counts and skip the regexes."""
    is_plain_count = f"trim(BOTH '-0123456789' FROM {cell}) = ''"
    return f"nullif(if({is_plain_count}, {cell}, {squeeze(regex_replace(cell, _DOT_LEADER_PATTERN))}), '')"


def _array_sum(values: Sql) -> Sql:
    return f"aggregate({values}, 0D, (total, term) -> total + coalesce(term, 0))"


def detect_report_header(
    cells_df: DataFrame, header_row: int | None = None
) -> DataFrame:
    """Return each workbook's age columns and their labels.

    Of the two candidate header rows, the one with more age-like labels is selected; ties go to the
    lower row. Pass ``header_row`` to override this heuristic for reports where it fails.
    """
    candidate_rows = (
        (_UPPER_HEADER_ROW, _LOWER_HEADER_ROW) if header_row is None else (header_row,)
    )
    candidates_df = cells_df.filter(
        f"{is_in('row_no', candidate_rows)} AND col_no >= {_FIRST_AGE_COLUMN}"
    )
    labels_df = with_columns(
        candidates_df,
        banda=regex_replace(_clean_cell("cell_text"), _HYPHENATION_PATTERN),
    )
    score = f"if({matches('banda', _AGE_LABEL_PATTERN)}, if(row_no = {candidate_rows[0]}, 1, -1), 0)"
    selected_row = f"if(sum({score}) OVER (PARTITION BY workbook) > 0, {candidate_rows[0]}, {candidate_rows[-1]})"
    age_columns_df = with_columns(labels_df, header_row=selected_row).filter(
        f"row_no = header_row AND NOT {is_in('lower(banda)', _NON_AGE_LABELS)}"
    )
    return project(age_columns_df, "workbook", "col_no", "header_row", "banda")


def extract_sex_rows(cells_df: DataFrame) -> DataFrame:
    """Return the rows within a cause block whose description starts with a sex label.

    Each row has its block's ``codigo`` and a ``counts`` map from column index to number. Empty and
    dash-only cells are omitted from the map; other non-numeric cells map to null.
    """
    body_df = project(
        cells_df.filter(f"row_no >= {_FIRST_DATA_ROW}"),
        "workbook",
        "row_no",
        "col_no",
        text=_clean_cell("cell_text"),
    )
    non_empty_df = body_df.filter(
        f"text <> '-' OR (text = '-' AND col_no = {_CODE_COLUMN})"
    )
    rows_df = aggregate(
        non_empty_df,
        "workbook",
        "row_no",
        cells="map_from_entries(collect_list((col_no, text)))",
    )
    code = f"cells[{_CODE_COLUMN}]"
    age_cells = (
        f"map_filter(cells, (position, text) -> position >= {_FIRST_AGE_COLUMN})"
    )
    parsed_df = project(
        rows_df,
        "workbook",
        "row_no",
        codigo=f"CASE WHEN {matches(f'lower({code})', _BLOCK_END_PATTERN)} THEN '' "
        f"WHEN {matches(code, _BLOCK_START_PATTERN)} THEN {code} END",
        description=f"if({code} IS NULL, lower(cells[{_SEX_COLUMN}]), NULL)",
        counts=f"transform_values({age_cells}, (position, text) -> {number('text')})",
    )
    filled_df = forward_fill(parsed_df, "codigo", within="workbook", order="row_no")
    has_sex = " OR ".join(f"startswith(description, {literal(sex)})" for sex in _SEXES)
    return filled_df.filter(f"codigo <> '' AND ({has_sex})")


def flatten_reports(sex_rows_df: DataFrame, age_columns_df: DataFrame) -> DataFrame:
    """Return one record per cause and exactly matching sex label, with deaths by age in ``ages``."""
    layouts_df = aggregate(
        age_columns_df, "workbook", layout="sort_array(collect_list((col_no, banda)))"
    )
    deaths = "if(map_contains_key(counts, age.col_no), counts[age.col_no], 0)"
    age_struct = (
        f"struct(age.col_no AS col_no, age.banda AS banda, {deaths} AS defunciones)"
    )
    return project(
        sex_rows_df.filter(is_in("description", _SEXES)).join(
            prepare_lookup(layouts_df), "workbook"
        ),
        "workbook",
        "row_no",
        "codigo",
        sexo="initcap(description)",
        ages=f"transform(layout, age -> {age_struct})",
    )


def _to_csv_records(flattened_df: DataFrame) -> DataFrame:
    formatted_count = (
        "if(cell = try_cast(cell AS int), string(int(cell)), string(cell))"
    )
    counts = f"transform(ages.defunciones, cell -> {formatted_count})"
    return project(
        flattened_df,
        file=_FILE_PATH,
        line_no="row_no",
        header=join_fields(
            "concat(array('Código', 'Sexo'), ages.banda)", CROSSTAB_SEPARATOR
        ),
        line_text=join_fields(
            f"concat(array(codigo, sexo), {counts})", CROSSTAB_SEPARATOR
        ),
    )


@dataclass(frozen=True)
class ConversionResult:
    """The result of :func:`convert_reports`.

    Attributes:
        folder: Output directory containing the CSV files.
        records: One row per converted record and age column.
        report_rows: Output of :func:`extract_sex_rows`, including rows that were not converted.
    """

    folder: str
    records: DataFrame
    report_rows: DataFrame


def convert_reports(
    lake: Lake, cells_df: DataFrame, output_dir: str
) -> ConversionResult:
    """Write one crosstab CSV per workbook to a new directory, ready for ingestion.

    Regardless of workbook size, each CSV is a directory of ordered part files that all have a header.
    Workbooks that produce no records are reported in ``audit.workbooks_without_records``.
    """
    if exists(lake.spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists; its files would mix with the converted ones"
        )
    sex_rows_df = materialize(extract_sex_rows(cells_df))
    flattened_df = materialize(
        flatten_reports(sex_rows_df, detect_report_header(cells_df))
    )
    empty_workbooks_df = (
        project(cells_df, "workbook")
        .distinct()
        .subtract(project(flattened_df, "workbook").distinct())
    )
    run_concurrently(
        lake.spark,
        lambda: write_csv_files(_to_csv_records(flattened_df), output_dir),
        lambda: lake.report("workbooks_without_records", empty_workbooks_df),
    )
    exploded_df = flattened_df.selectExpr(
        "workbook", "row_no", "codigo", "sexo", "inline_outer(ages)"
    )
    columns = ("workbook", "row_no", "col_no", "codigo", "sexo", "banda", "defunciones")
    return ConversionResult(output_dir, project(exploded_df, *columns), sex_rows_df)


@dataclass(frozen=True)
class ReconciliationResult:
    """Report and converted-file totals per code and per workbook, with an overall pass/fail flag."""

    codes: DataFrame
    workbooks: DataFrame
    passed: bool


def verify_conversion(conversion: ConversionResult) -> ReconciliationResult:
    """Reconcile each cause's deaths in the report with those read back from the output file.

    The report totals are deliberately more lenient than the conversion: they include unlabelled
    columns and sex labels with a footnote marker, the cases where the conversion drops deaths.
    """
    spark = conversion.records.sparkSession
    converted_counts = (
        f"transform(slice(fields, 3, size(fields)), field -> {number('field')})"
    )
    combined_df = union_sources(
        [
            project(
                conversion.report_rows,
                "workbook",
                "codigo",
                file_path=_FILE_PATH,
                reported=_array_sum("map_values(counts)"),
            ),
            project(
                records(read_lines(spark, conversion.folder), CROSSTAB_SEPARATOR),
                "file_path",
                codigo="fields[0]",
                converted=_array_sum(converted_counts),
            ),
        ]
    )
    totals_df = aggregate(
        combined_df,
        "file_path",
        "codigo",
        workbook="coalesce(max(workbook), file_path)",
        report_total=truncate_to_bigint("coalesce(sum(reported), 0)"),
        converted_total=truncate_to_bigint("coalesce(sum(converted), 0)"),
    )
    codes_df = materialize(
        project(
            totals_df,
            "workbook",
            "codigo",
            "report_total",
            "converted_total",
            difference="try_subtract(converted_total, report_total)",
            matches="converted_total = report_total",
        )
    )
    workbooks_df = aggregate(
        codes_df,
        "workbook",
        report_total="try_sum(report_total)",
        converted_total="try_sum(converted_total)",
        workbook_ok="bool_and(matches IS TRUE)",
    )
    passed = codes_df.filter("matches IS NOT TRUE").isEmpty()
    if not passed:
        log.warning("The files in %s do not add up to their reports", conversion.folder)
    codes_with_status_df = codes_df.join(
        project(workbooks_df, "workbook", "workbook_ok"), "workbook"
    )
    return ReconciliationResult(codes_with_status_df, workbooks_df, passed)
