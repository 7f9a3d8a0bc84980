"""Carrier invoice audits: invoicing lag, total reconciliation and duplicate billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.dates import parse_iso_date, trunc_to_month
from tallyboard.functions.numbers import HALF_A_CENT, finite_or_zero
from tallyboard.operators.medians import histogram_median
from tallyboard.plans.shipping.lines import surcharge_sum
from tallyboard.sources.tables import Source, Tables


def invoice_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days to first invoice by ship month, to show how long a window stays incomplete."""
    shipments = (
        Tables.of(spark, source)["shipment"]
        .withColumn("day", evaluate_once(parse_iso_date("ship_date")))
        .filter("tracking_no IS NOT NULL AND day <= invoice_date")
        .groupBy("tracking_no", "day")
        .agg(F.expr("datediff(min(invoice_date), day) AS lag"))
    )
    histogram = shipments.groupBy(
        trunc_to_month("day").alias("month_start"), "lag"
    ).count()
    return histogram.groupBy("month_start").agg(
        F.expr("sum(count) AS shipments"),
        histogram_median("lag", "count").alias("median_lag"),
        F.expr("max(lag) AS max_lag"),
        *[
            F.expr(
                f"100D * sum(if(lag <= {days}, count, 0)) / sum(count) AS within_{days}_pct"
            )
            for days in (14, 28)
        ],
    )


def invoice_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile invoice totals against base freight plus surcharges, and count mismatched lines."""
    lines = Tables.of(spark, source)["shipment"].withColumns(
        {
            "billed": finite_or_zero("total"),
            "expected": finite_or_zero("base_freight") + surcharge_sum(),
        }
    )
    is_overbilled = f"billed - expected > {HALF_A_CENT}"
    return lines.groupBy("invoice_no", "invoice_date").agg(
        F.expr("count(*) AS invoice_lines"),
        F.expr("sum(billed) AS billed_total"),
        F.expr("sum(expected) AS expected_total"),
        F.expr(f"count_if({is_overbilled}) AS over_lines"),
        F.expr(f"count_if(expected - billed > {HALF_A_CENT}) AS under_lines"),
        F.expr(f"sum(if({is_overbilled}, billed - expected, 0)) AS overbilled"),
    )


def repeated_freight_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Find shipments billed on multiple invoices, with the `excess` over their largest charge.

    Repeated lines within one invoice are duplicate loads and count as a single billing.
    """
    billings = (
        Tables.of(spark, source)["shipment"]
        .filter("tracking_no IS NOT NULL")
        .groupBy("tracking_no", "invoice_no")
        .agg(
            F.expr("count(*) AS loads"),
            F.expr("min(invoice_date) AS earliest"),
            F.expr("max(invoice_date) AS latest"),
            F.max(finite_or_zero("total")).alias("charge"),
        )
    )
    return (
        billings.groupBy("tracking_no")
        .agg(
            F.expr("count(*) AS billings"),
            F.expr("sum(loads) AS loaded_rows"),
            F.expr("min(earliest) AS first_invoice_date"),
            F.expr("max(latest) AS last_invoice_date"),
            F.expr("sum(charge) AS billed_total"),
            F.expr("sum(charge) - max(charge) AS excess"),
        )
        .filter("billings > 1")
    )
