"""Parse the manually maintained manufacturing sheet into typed rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.dates import (
    DATE_WITH_YEAR_PATTERN,
    MONTH_DAY_PATTERN,
    typed_date,
)
from tallyboard.functions.numbers import or_zero, parse_plain_number, sum_columns
from tallyboard.functions.text import or_empty, strip, stripped_or_null
from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.reuse import cached
from tallyboard.reporting import AS_OF
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

# Row types that count as orders; other types, such as samples, are excluded.
ORDER_TYPES = ("Claim", "Reorder", "Job")

# A count this large is a data entry error, such as a pasted order number.
_LINE_ITEM_COUNT_LIMIT = 1e9

QUARANTINE_SCHEMA = f"{SCHEMAS['mfg_sheet']}, rejected_for STRING"


def parse_line_item_count() -> Column:
    """Parse the line item count, truncating toward zero; return 0 if invalid or out of range."""
    return or_zero(
        parse_plain_number("line_items_count", below=_LINE_ITEM_COUNT_LIMIT).cast(
            "bigint"
        )
    )


def classify_orders(sheet: DataFrame, as_of: date) -> DataFrame:
    """Add `kind` and `order_day`, parsed from the sheet's `order_type` and `order_date`.

    `rejected_for` is null for valid rows, and otherwise 'other_type' or 'no_date'.
    """
    return (
        sheet.withColumns(
            {"kind": strip("order_type"), "typed_on": strip("order_date")}
        )
        .withColumn("order_day", evaluate_once(typed_date("typed_on", as_of)))
        .selectExpr(
            "*",
            f"""CASE WHEN kind IS NULL OR kind NOT IN {ORDER_TYPES} THEN 'other_type'
                WHEN order_day IS NULL THEN 'no_date' END AS rejected_for""",
        )
    )


def sheet_rows(tables: Tables, as_of: date) -> DataFrame:
    """Apply `classify_orders` and add `line_items`, preserving all sheet rows and raw values."""
    return classify_orders(tables["mfg_sheet"], as_of).withColumn(
        "line_items", parse_line_item_count()
    )


def mfg_sheet_load(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Load the sheet's CSV files into the typed `mfg_orders` table and return its contents.

    Rejected rows are written unchanged to `mfg_quarantine` with a reason, for manual correction.
    Each run overwrites both tables.
    """
    folder = output or create_temp_folder(spark, "sheet")
    parsed = sheet_rows(Tables.of(spark, source).landed("mfg_sheet"), as_of)
    valid_orders = parsed.filter("rejected_for IS NULL").withColumns(
        {
            "partner": stripped_or_null("manufacturer"),
            "order_type": F.col("kind"),
            "year_inferred": F.col("typed_on").rlike(MONTH_DAY_PATTERN),
            "notes": stripped_or_null("notes"),
        }
    )
    schema = """order_no BIGINT, job_id BIGINT, partner STRING, order_type STRING, order_day DATE,
        year_inferred BOOLEAN, line_items BIGINT, notes STRING"""
    orders = VersionedTable(spark, f"{folder}/mfg_orders", schema)
    quarantine = VersionedTable(spark, f"{folder}/mfg_quarantine", QUARANTINE_SCHEMA)
    with cached(parsed):
        run_concurrently(
            spark,
            lambda: orders.overwrite(valid_orders),
            lambda: quarantine.overwrite(parsed.filter("rejected_for IS NOT NULL")),
        )
    return orders.read()


def order_date_quality(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize order date parsing outcomes, including how often the year is inferred."""
    date_counts = (
        Tables.of(spark, source)["mfg_sheet"]
        .groupBy("order_date")
        .agg(F.expr("count(*) AS sheet_rows"))
        .withColumn("text", strip(or_empty("order_date")))
        .withColumn("day", typed_date("text", as_of))
    )
    text = F.col("text")
    outcome = (
        F.when(text == "", "blank")
        .when(
            ~text.rlike(f"{DATE_WITH_YEAR_PATTERN}|{MONTH_DAY_PATTERN}"), "other_form"
        )
        .when(F.isnull("day"), "impossible")
        .when(text.rlike(DATE_WITH_YEAR_PATTERN), "full")
        .when(F.year("day") == as_of.year, "this_year")
        .otherwise("last_year")
    )
    return date_counts.groupBy(outcome.alias("outcome")).agg(
        *sum_columns("sheet_rows"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )
