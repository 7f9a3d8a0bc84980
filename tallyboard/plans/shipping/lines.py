"""Line-level measures for carrier invoices.

Surcharges are summed within each row. Exploding them first would count the line's total once per
surcharge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.dates import parse_iso_date
from tallyboard.functions.numbers import finite_or_zero, percent, positive_or_null
from tallyboard.functions.text import or_empty
from tallyboard.reporting import Period
from tallyboard.sources.tables import Tables

LINE_MEASURES = (
    "shipments",
    "pallets",
    "total_cost",
    "total_weight",
    "other_surcharges",
)

# A line has a cost per pound if its weight and total are finite and positive.
IS_PRICED = (
    "weight > 0 AND weight < double('inf') AND total > 0 AND total < double('inf')"
)


def is_fuel(charge_type: Column) -> Column:
    """Return whether the charge type contains 'fuel' (case-insensitive), or false if it is null."""
    return or_empty(charge_type).rlike("(?i)fuel")


def surcharge_sum(fuel: bool | None = None) -> Column:
    """Sum a line's surcharges: all by default, fuel only if `fuel` is True, non-fuel if False."""
    entries = F.col("surcharges")
    if fuel is not None:
        entries = F.filter(entries, lambda entry: is_fuel(entry["charge_type"]) == fuel)
    total = F.aggregate(
        entries, F.lit(0.0), lambda acc, entry: acc + finite_or_zero(entry["amount"])
    )
    return F.coalesce(total, F.lit(0.0))


def get_shipped_lines(tables: Tables, period: Period) -> DataFrame:
    """Return the job ID, dates and additive `LINE_MEASURES` of lines with a valid ship date in `period`."""
    # ISO dates sort lexicographically, and filtering on the raw string allows predicate pushdown.
    period_lines = tables["shipment"].filter(
        f"ship_date BETWEEN '{period.start}' AND '{period.end}'"
    )
    return period_lines.select(
        "job_id",
        "invoice_date",
        evaluate_once(parse_iso_date("ship_date")).alias("day"),
        F.expr("1L AS shipments"),
        F.expr("if(is_pallet, 1L, 0L) AS pallets"),
        finite_or_zero("total").alias("total_cost"),
        finite_or_zero("weight").alias("total_weight"),
        surcharge_sum(fuel=False).alias("other_surcharges"),
    ).filter("day IS NOT NULL")


def get_priced_lines(tables: Tables) -> DataFrame:
    """Return lines with a finite, positive weight and total, adding `line_cost_per_lb`."""
    return (
        tables["shipment"]
        .filter(IS_PRICED)
        .fillna(False, "is_pallet")
        .selectExpr("*", "total / weight AS line_cost_per_lb")
    )


def cost_per_lb() -> Column:
    """Divide total cost by total weight. Like the other ratios, null unless the divisor is positive."""
    return (F.col("total_cost") / positive_or_null("total_weight")).alias("cost_per_lb")


def pallet_pct() -> Column:
    """Return the percentage of lines shipped on a pallet."""
    return percent("pallets", "shipments").alias("pallet_pct")


def surcharge_pct() -> Column:
    """Return non-fuel surcharges as a percentage of total cost."""
    return percent("other_surcharges", positive_or_null("total_cost")).alias(
        "surcharge_pct"
    )
