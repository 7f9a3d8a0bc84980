"""Load the carrier's invoice workbooks.

A workbook has one row per invoice line, with headers that match the columns of the shipment
table. Surcharges are in wide format: 'Charge Type 1', 'Charge Amount 1', 'Charge Type 2', ...
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import parse_date_with_year, parse_iso_date
from tallyboard.functions.display import concat_text
from tallyboard.functions.numbers import parse_formatted_number
from tallyboard.functions.text import is_blank, strip
from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.reuse import cached
from tallyboard.operators.validation import log_report
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.versioned import VersionedTable
from tallyboard.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)

REQUIRED_HEADERS = ("invoice_no", "invoice_date", "total")

# Rows missing these values are footers or notes rather than invoice lines.
REQUIRED_VALUES = ("invoice_no", "invoice_date")


def parse_shipment_records(raw_df: DataFrame) -> DataFrame:
    """Parse each workbook row's `cells` string map into a typed shipment with nested surcharges.

    If a required value is missing or a cell can't be parsed, `rejected_for` holds the reason.
    Only rejected rows keep their raw `cells`.
    """
    cells = F.col("cells")
    parsers = {
        "invoice_no": _parse_integer,
        "invoice_date": _parse_date,
        "job_id": _parse_integer,
        "weight": _parse_amount,
        "base_freight": _parse_amount,
        "total": _parse_amount,
        "is_pallet": lambda cell: F.coalesce(
            cell.try_cast("boolean"), _parse_amount(cell) != 0
        ),
    }
    charge_indices = F.expr(
        """array_sort(array_distinct(array_compact(transform(map_keys(cells),
        key -> if(substring_index(key, '_', 2) IN ('charge_type', 'charge_amount'),
            try_cast(substring_index(key, '_', -1) AS INT), NULL)))))"""
    )

    def build_surcharge(index: Column) -> Column:
        charge_type, amount = (
            cells[concat_text(f"charge_{field}_", index)]
            for field in ("type", "amount")
        )
        return F.struct(
            charge_type.alias("charge_type"), _parse_amount(amount).alias("amount")
        )

    def is_invalid_charge_amount(header: Column, cell: Column) -> Column:
        return (
            header.startswith("charge_amount_")
            & F.isnull(_parse_amount(cell))
            & ~is_blank(cell)
        )

    parsed_df = raw_df.withColumns(
        {
            **{name: parse(cells[name]) for name, parse in parsers.items()},
            "tracking_no": cells["tracking_no"],
            "ship_date": _normalize_date_cell(cells["ship_date"]),
            "surcharges": F.transform(charge_indices, build_surcharge),
        }
    )
    rejection_reason = F.coalesce(
        *[
            F.when(F.isnull(name) & ~is_blank(cells[name]), f"bad {name}")
            for name in parsers
        ],
        *[F.when(F.isnull(name), f"no {name}") for name in REQUIRED_VALUES],
        F.when(
            F.size(F.map_filter(cells, is_invalid_charge_amount)) > 0,
            "bad charge_amount",
        ),
    )
    validated_df = parsed_df.withColumn("rejected_for", rejection_reason)
    return validated_df.withColumn("cells", F.when(F.isnotnull("rejected_for"), cells))


def load_invoice_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a folder of invoice workbooks into the `shipment` table in `output` and return it.

    Unreadable files are skipped entirely and listed in `unreadable_workbooks`. Invalid rows are
    quarantined in `rejected_lines`. Both tables record the reason, and source files are not moved.
    If `output` is the input tables folder, downstream jobs read these shipments.
    """
    output = output or create_temp_folder(spark, "invoices")
    shipment_table = VersionedTable(spark, f"{output}/shipment", SCHEMAS["shipment"])

    def quarantine(
        df: DataFrame, table_name: str, columns_ddl: str, message: str
    ) -> None:
        table = VersionedTable(
            spark, f"{output}/{table_name}", f"file STRING, {columns_ddl}"
        )
        table.overwrite(df)
        log_report(log, table.read(), table.path, message)

    with cached(
        parse_shipment_records(read_workbooks(spark, source, REQUIRED_HEADERS))
    ) as parsed_df:
        lines_df = parsed_df.filter("problem IS NULL")
        run_concurrently(
            spark,
            lambda: shipment_table.overwrite(lines_df.filter("rejected_for IS NULL")),
            lambda: quarantine(
                lines_df.filter("rejected_for IS NOT NULL"),
                "rejected_lines",
                "cells MAP<STRING, STRING>, rejected_for STRING",
                "Set aside a row of %(file)s: %(rejected_for)s",
            ),
            lambda: quarantine(
                parsed_df.filter("problem IS NOT NULL"),
                "unreadable_workbooks",
                "problem STRING",
                "Set aside %(file)s: %(problem)s",
            ),
        )
    return shipment_table.read()


def _parse_amount(cell: Column) -> Column:
    """Parse a raw numeric cell or a formatted amount such as '$1,234.50'."""
    return F.coalesce(cell.try_cast("double"), parse_formatted_number(cell))


def _parse_integer(cell: Column) -> Column:
    return F.coalesce(
        cell.try_cast("bigint"), cell.try_cast("decimal(20, 0)").try_cast("bigint")
    )


def _parse_date(cell: Column) -> Column:
    text = strip(_normalize_date_cell(cell))
    return F.coalesce(
        parse_iso_date(F.substring(text, 1, 10)), parse_date_with_year(text)
    )


def _normalize_date_cell(cell: Column) -> Column:
    """Convert Excel serial dates (days since 1899-12-30) to ISO strings; keep other values."""
    parsed_date = F.date_add(
        F.expr("DATE '1899-12-30'"), cell.try_cast("double").cast("int")
    )
    return F.when(
        cell.rlike("^[0-9]{5}([.][0-9]+)?$"), parsed_date.cast("string")
    ).otherwise(cell)
