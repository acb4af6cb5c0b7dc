"""Tests for workbook report conversion. The reports and their data errors are synthetic."""

import csv

import pytest

from tests.support import assert_same_rows, make_raw_df, rows
from vitalake.ingest.workbooks import (
    convert_reports,
    detect_report_header,
    verify_conversion,
)
from vitalake.staging.crosstab import unpivot_bands

HEADER = [
    ["Código", "Causa", "Total", "Grupos de edad"],
    [None, None, None, "Meno- res\nde 1", "1 a 4", "TOTAL"],
]
REPORT = [
    *HEADER,
    [None, "Hombres", "9", "9"],
    ["005 y 006", "A cause......"],
    [None, " HOMBRES……", "3", "1.5", "n.d."],
    ["a note", "Hombres", "9", "9"],
    ["-", "Hombres", "9", "9"],
    ["", "Mujeres", "2", "-", "2"],
    ["019-040", "A subtotal"],
    [None, "Hombres", "9", "9"],
    ["U07", "Another cause"],
    [None, "Mujeres", "4", "..", "4"],
]
LOSSY_ROWS = [
    [None, "Hombres (p)", "5", "5"],
    [None, "Mujeres", "1", None, None, None, "1"],
]


def make_cells_df(spark, **reports):
    records = [
        {
            "workbook": f"reports/{name}.xlsx",
            "row_no": row_no,
            "col_no": col_no,
            "cell_text": text,
        }
        for name, report in reports.items()
        for row_no, row in enumerate(report, 4)
        for col_no, text in enumerate(row)
    ]
    return make_raw_df(spark, "report_cells", *records)


def test_header_detection_picks_row_with_most_age_bands_and_later_row_on_tie(spark):
    upper_header_rows = [[None] * 3 + ["1", "5a9"], [None] * 3 + ["2", "other"]]
    tied_header_rows = [[None] * 3 + ["1"], [None] * 3 + ["2"]]
    cells_df = make_cells_df(spark, upper=upper_header_rows, tied=tied_header_rows)

    assert_same_rows(
        rows(detect_report_header(cells_df), "header_row", "banda"),
        [(4, "1"), (4, "5a9"), (5, "2")],
    )
    assert_same_rows(
        rows(detect_report_header(cells_df, header_row=5), "banda"),
        [("2",), ("other",), ("2",)],
    )


def test_verification_detects_deaths_missing_from_conversion_or_output_file(
    spark, lake, tmp_path
):
    conversion = convert_reports(
        lake, make_cells_df(spark, report=REPORT + LOSSY_ROWS), str(tmp_path / "out")
    )
    (csv_path,) = tmp_path.glob("out/*/*/*.csv")
    csv_path.with_name(f".{csv_path.name}.crc").unlink()
    csv_path.write_bytes(csv_path.read_bytes().replace(b"Mujeres;0;2", b"Mujeres;0;0"))

    result = verify_conversion(conversion)

    assert not result.passed
    assert_same_rows(
        rows(result.codes, "codigo", "difference"), [("005 y 006", -2), ("U07", -6)]
    )
    assert rows(result.workbooks) == [("reports/report.xlsx", 13, 5, False)]


def test_conversion_raises_if_output_folder_exists(spark, lake, tmp_path):
    with pytest.raises(FileExistsError):
        convert_reports(lake, make_cells_df(spark, report=REPORT), str(tmp_path))
