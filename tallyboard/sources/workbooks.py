"""Parse Excel workbooks into rows of string cells on the executors.

Spark has no built-in Excel reader. `.xlsx` is parsed with the standard library; legacy `.xls`
requires the optional `xlrd` package on the executors.
"""

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.storage import SharedPath

# Pickle this module by value so executors don't need tallyboard installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("cells", pa.map_(pa.string(), pa.string())),
        ("problem", pa.string()),
    ]
)
_XLS_SIGNATURE = bytes.fromhex("d0cf11e0")

# OOXML escape sequence for characters that XML can't represent, such as '_x000D_'.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")

SheetRow = dict[int, str]


def read_workbooks(
    spark: SparkSession, folder: str, required_headers: Sequence[str] = ()
) -> DataFrame:
    """Read each workbook's first sheet as rows of `file` and `cells`, keyed by snake_case header.

    Every file in the directory appears in the output. A file that is corrupt, empty, hidden or
    missing any of `required_headers` produces a single row with the reason in `problem`.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    records = parse_sheet_records(content.as_py(), required_headers)
                    rows = [{"file": path, "cells": cells} for cells in records]
                    rows = rows or [
                        {"file": path, "problem": "no rows below the headings"}
                    ]
                except MemoryError:
                    raise
                except Exception as error:
                    rows = [
                        {"file": path, "problem": f"{type(error).__name__}: {error}"}
                    ]
                yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)

    binary_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    parsed_df = binary_df.select("path", "content").mapInArrow(
        parse_batches, "file STRING, cells MAP<STRING, STRING>, problem STRING"
    )
    files = SharedPath(spark, folder).files()
    skipped = [
        (file.path, None, file.why_skipped) for file in files if file.why_skipped
    ]
    return (
        parsed_df.union(spark.createDataFrame(skipped, parsed_df.schema))
        if skipped
        else parsed_df
    )


def parse_sheet_records(
    content: bytes, required_headers: Sequence[str]
) -> list[dict[str, str]]:
    """Parse the first sheet's data rows into dicts keyed by header, omitting empty cells."""
    iter_rows = (
        _iter_xls_rows if content.startswith(_XLS_SIGNATURE) else _iter_xlsx_rows
    )
    rows = filter(None, iter_rows(content))
    headers = {
        column: re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")
        for column, text in next(rows, {}).items()
    }
    if missing := set(required_headers) - set(headers.values()):
        raise ValueError(f"no heading for {', '.join(sorted(missing))}")
    return [
        {headers[col]: text for col, text in row.items() if col in headers}
        for row in rows
    ]


def _iter_xlsx_rows(content: bytes) -> Iterator[SheetRow]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared_strings = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = list(
                map(_text, ElementTree.fromstring(archive.read("xl/sharedStrings.xml")))
            )
        for _, element in ElementTree.iterparse(
            archive.open(_find_first_sheet_path(archive))
        ):
            if element.tag.endswith("}row"):
                yield _parse_xlsx_row(element, shared_strings)
                element.clear()


def _find_first_sheet_path(archive: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.get("Target") for rel in relationships}[rel_id]
    return target[1:] if target.startswith("/") else f"xl/{target}"


def _parse_xlsx_row(
    row: ElementTree.Element, shared_strings: Sequence[str]
) -> SheetRow:
    value_tag = row.tag.removesuffix("row") + "v"
    cells, column = {}, 0
    for cell in row:
        column = _parse_column_number(cell.get("r")) if cell.get("r") else column + 1
        text = (
            _text(cell[-1])
            if cell.get("t") == "inlineStr"
            else cell.findtext(value_tag)
        )
        if text is not None:
            cells[column] = shared_strings[int(text)] if cell.get("t") == "s" else text
    return cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _text(string: ElementTree.Element) -> str:
    text = "".join(
        [node.text or "" for node in string.iter() if node.tag.endswith("}t")]
    )
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _iter_xls_rows(content: bytes) -> Iterator[SheetRow]:
    try:
        import xlrd
    except ImportError as error:
        raise ValueError("a legacy .xls workbook needs the package xlrd") from error
    sheet = xlrd.open_workbook(file_contents=content).sheet_by_index(0)
    for row_idx in range(sheet.nrows):
        yield {
            col: str(value)
            for col, value in enumerate(sheet.row_values(row_idx))
            if value != ""
        }
