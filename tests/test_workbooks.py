"""Tests for loading carrier workbooks as shipment records, using synthetic valid and corrupt files."""

import sys
import zipfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

from tallyboard.plans.shipping.kpis import shipping_summary
from tallyboard.plans.shipping.workbook_load import load_invoice_workbooks
from tallyboard.sources import workbooks
from tallyboard.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows

NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HEADERS = [
    "Total",
    "Invoice No.",
    "INVOICE DATE",
    "Ship Date",
    "Is Pallet",
    "Tracking No",
]
HEADERS += ["Charge Type 10", "Charge Amount 10", "Charge Type 2", "Charge Amount 2"]


def write_workbook(path: Path, rows_xml: str, headers: list[str] = HEADERS) -> None:
    """Write an XLSX file as spreadsheet programs do, with shared strings and empty cells omitted."""
    shared_strings_xml = "".join(
        f"<si><r><t>{text[0]}</t></r><r><t>{text[1:]}</t></r></si>" for text in headers
    )
    header_xml = "".join(
        f'<c t="s"><v>{index}</v></c>' for index in range(len(headers))
    )
    parts = {
        "xl/workbook.xml": f'<workbook {NAMESPACE} xmlns:r="urn:links"><sheets><sheet r:id="b"/>'
        '<sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="other.xml"/>'
        '<Relationship Id="b" Target="worksheets/lines.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {NAMESPACE}>{shared_strings_xml}</sst>",
        "xl/worksheets/lines.xml": f"<worksheet {NAMESPACE}><sheetData><row/><row>{header_xml}</row>"
        f"{rows_xml}</sheetData></worksheet>",
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)


def make_row_xml(**cells) -> str:
    cell_elements = [
        (
            f'<c r="{column}9" t="inlineStr"><is><t>{value}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{column}9"><v>{value}</v></c>'
        )
        for column, value in cells.items()
    ]
    return f"<row>{''.join(cell_elements)}</row>"


def test_load_casts_columns_and_nests_surcharges(spark, tmp_path, output):
    full_row = make_row_xml(
        A=20.5, B=7, C=46162, D=46149, E=1, F="A &amp; 1", G="Fuel", H=3, J=-1.5
    )
    sparse_row = make_row_xml(B="8", C="2026-05-20", D="soon", F="B")
    write_workbook(tmp_path / "in" / "may" / "a.xlsx", full_row + "<row/>" + sparse_row)
    loaded_df = load_invoice_workbooks(spark, str(tmp_path / "in"), output)
    columns = (
        "tracking_no",
        "invoice_no",
        "invoice_date",
        "ship_date",
        "total",
        "is_pallet",
    )
    assert collect_sorted_rows(loaded_df, *columns, "surcharges") == [
        (
            "A & 1",
            7,
            date(2026, 5, 20),
            "2026-05-07",
            20.5,
            True,
            [(None, -1.5), ("Fuel", 3.0)],
        ),
        ("B", 8, date(2026, 5, 20), "soon", None, None, []),
    ]


def test_escaped_characters_are_decoded(spark, tmp_path, output):
    write_workbook(
        tmp_path / "in" / "a.xlsx",
        make_row_xml(B=7, C=46162, F="A_x000D_B_x005F_x000D_"),
    )
    loaded_df = load_invoice_workbooks(spark, str(tmp_path / "in"), output)
    assert collect_sorted_rows(loaded_df, "tracking_no") == [("A\rB_x000D_",)]


def test_downstream_jobs_read_loaded_shipments(spark, tmp_path, output):
    write_workbook(
        tmp_path / "in" / "a.xlsx",
        make_row_xml(A=20, B=7, C=46162, D=46149, G="Liftgate", H=5),
    )
    load_invoice_workbooks(spark, str(tmp_path / "in"), output)
    summary_df = shipping_summary(spark, output)
    assert collect_sorted_rows(summary_df, "end_date", "surcharge_pct") == [
        (date(2026, 5, 7), 25.0)
    ]


def test_unreadable_files_are_quarantined_without_partial_load(
    spark, tmp_path, output, caplog
):
    input_dir = tmp_path / "in"
    row_xml = make_row_xml(A=1, B=7, C=46162)
    write_workbook(input_dir / "good.xlsx", row_xml)
    write_workbook(input_dir / "torn.xlsx", row_xml + "<row><c>")
    write_workbook(input_dir / "budget.xlsx", row_xml, ["Item", "Total"])
    (input_dir / "login.xlsx").write_text("<html>Please sign in</html>")
    (input_dir / "empty.xlsx").touch()
    write_workbook(input_dir / "_may.xlsx", row_xml)
    write_workbook(input_dir / "blank.xlsx", "")
    (input_dir / "old.xls").write_bytes(bytes.fromhex("d0cf11e0"))
    assert load_invoice_workbooks(spark, str(input_dir), output).count() == 1
    quarantined_files = (
        VersionedTable.open(spark, f"{output}/unreadable_workbooks").read().collect()
    )
    errors_by_file = {Path(file).name: error for file, error in quarantined_files}
    assert set(errors_by_file) == {file.name for file in input_dir.iterdir()} - {
        "good.xlsx"
    }
    assert "invoice_no" in errors_by_file["budget.xlsx"] and "torn.xlsx" in caplog.text
    assert len(list(input_dir.iterdir())) == 8


def test_formatted_text_is_parsed_and_invalid_rows_are_quarantined(
    spark, tmp_path, output
):
    rows = [
        make_row_xml(A="$1,234.50", B=7, C="5/20/2026", D="5/7/2026", H="$1,000"),
        make_row_xml(A=1234.5, F="TOTAL"),
        make_row_xml(A="ask Pat", B=7, C=46162),
        make_row_xml(A=1, B=7, C="May"),
        make_row_xml(A=1, B=7, C=46162, H="waived"),
    ]
    write_workbook(tmp_path / "in" / "a.xlsx", "".join(rows))
    loaded_df = load_invoice_workbooks(spark, str(tmp_path / "in"), output)
    assert collect_sorted_rows(
        loaded_df, "total", "invoice_date", "ship_date", "surcharges"
    ) == [(1234.5, date(2026, 5, 20), "5/7/2026", [(None, 1000)])]
    rejected_df = VersionedTable.open(spark, f"{output}/rejected_lines").read()
    assert collect_sorted_rows(rejected_df, "rejected_for", "cells.total") == [
        ("bad charge_amount", "1"),
        ("bad invoice_date", "1"),
        ("bad total", "ask Pat"),
        ("no invoice_no", "1234.5"),
    ]


def test_legacy_workbooks_are_parsed_with_xlrd(monkeypatch):
    rows = [["Invoice No", "Total"], [7.0, ""]]
    sheet = SimpleNamespace(nrows=len(rows), row_values=rows.__getitem__)
    workbook = SimpleNamespace(sheet_by_index=lambda _: sheet)
    monkeypatch.setitem(
        sys.modules, "xlrd", SimpleNamespace(open_workbook=lambda **_: workbook)
    )
    assert workbooks.parse_sheet_records(bytes.fromhex("d0cf11e0"), ["total"]) == [
        {"invoice_no": "7.0"}
    ]
