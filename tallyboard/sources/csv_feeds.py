"""Read and write CSV feeds, the delivery format for exports and spreadsheets.

Each file is parsed using its own header. Only the headers are read up front, to group the files
by column layout; Spark then reads each group in one scan.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import ListedFile, SharedPath

# Required columns per feed. All other columns are optional and read as null when missing.
REQUIRED_COLUMNS = {
    "lead_time_feed": {"install_date", "days_deposit_to_install"},
    "refacing_feed": {"job_id", "sold_at", "revenue"},
    "mfg_sheet": {"order_type", "order_date", "line_items_count"},
}

# Headers that differ from the column name by more than case and punctuation.
_HEADER_ALIASES = {"type": "order_type"}

# RFC 4180: quotes inside a cell are doubled, and backslashes are literal. Multiline CSV files are
# not splittable across tasks, so output files are kept small.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "quoteAll": True,
    "maxRecordsPerFile": 1_000_000,
}

_QUOTED_CELL_PATTERN = r'(?:^\x{FEFF}?|,)(?:"[^"]*+")++(?=,|\z)'
_HEADER_BYTES = 1 << 16
_HEADER_READERS = 16


class MissingColumnsError(ValueError):
    """Raised when a source is missing a column that its KPIs depend on."""


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, its header's column names, and its rejection reason (`problem`), if any."""

    listed: ListedFile
    columns: tuple[str, ...] = ()
    problem: str | None = None


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV files with headers, preserving cell values."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's CSV file or folder into its declared schema, regardless of column order.

    The read fails if any file is missing a required column. Empty and hidden files are skipped.
    """
    listed_files = [
        file for file in SharedPath(spark, path).files() if not file.why_skipped
    ]
    if not listed_files:
        raise FileNotFoundError(f"There is no file with a header in {path}")
    files = inspect_files(spark, listed_files, feed)
    if errors := [
        f"{file.listed.path}: {file.problem}" for file in files if file.problem
    ]:
        raise MissingColumnsError(errors[0])
    return cast_to_feed_schema(read_cells(spark, files, feed), feed)


def inspect_files(
    spark: SparkSession, files: Iterable[ListedFile], feed: str
) -> list[CsvFile]:
    """Read each file's header and validate it against the feed's required columns."""
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        return list(
            pool.map(partial(_inspect_file, spark, REQUIRED_COLUMNS[feed]), files)
        )


def read_cells(spark: SparkSession, files: Sequence[CsvFile], feed: str) -> DataFrame:
    """Read the feed's columns as untrimmed strings (null if empty or missing), plus `source_file`.

    Commas, quotes and line breaks in quoted cells are preserved, and invalid UTF-8 bytes become
    U+FFFD. If a header is duplicated, the first column is used.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    paths_by_layout = defaultdict(list)
    for file in files:
        paths_by_layout[file.columns, file.listed.size > max_partition_bytes].append(
            file.listed.pattern
        )
    layout_dfs = []
    for (columns, is_large), paths in paths_by_layout.items():
        schema = ", ".join(f"cell{index} STRING" for index in range(len(columns)))
        use_multiline = not is_large or _has_multiline_cells(spark, paths)
        column_exprs = [
            f"{f'cell{columns.index(name)}' if name in columns else 'string(NULL)'} AS {name}"
            for name in StructType.fromDDL(SCHEMAS[feed]).names
        ]
        raw_df = spark.read.options(**CSV_OPTIONS).csv(
            paths, schema, multiLine=use_multiline
        )
        source_file_expr = (
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file"
        )
        layout_dfs.append(raw_df.selectExpr(*column_exprs, source_file_expr))
    return reduce(DataFrame.union, layout_dfs)


def cast_to_feed_schema(df: DataFrame, feed: str) -> DataFrame:
    """Cast a feed's columns to their declared types; values that fail to cast become null."""
    schema = StructType.fromDDL(SCHEMAS[feed])
    return df.select(*[df[field.name].try_cast(field.dataType) for field in schema])


def column_name(heading: str) -> str:
    """Normalize a header such as 'Line Items Count' to its column name."""
    name = re.sub(r"[^a-z0-9]+", "_", heading.lower()).strip("_")
    return _HEADER_ALIASES.get(name, name)


def _inspect_file(spark: SparkSession, required: set[str], file: ListedFile) -> CsvFile:
    if file.why_skipped:
        return CsvFile(file, problem=file.why_skipped)
    try:
        head_text = (
            SharedPath(spark, file.path)
            .head(_HEADER_BYTES)
            .decode("utf-8-sig", "replace")
        )
    except Py4JJavaError as error:
        raise OSError(
            f"[FAILED_READ_FILE] {file.path}: {error.java_exception}"
        ) from error
    reader = csv.reader(io.StringIO(head_text, newline=""))
    columns = tuple(map(column_name, next(filter(None, reader), [])))
    missing = ", ".join(sorted(required - set(columns)))
    return CsvFile(file, columns, f"no column for {missing}" if missing else None)


def _has_multiline_cells(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether any line has an unclosed quote. Files without one are splittable."""
    unquoted = F.regexp_replace("value", _QUOTED_CELL_PATTERN, "")
    return not spark.read.text(paths).filter(unquoted.contains('"')).isEmpty()
