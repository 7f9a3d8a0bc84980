"""Predict shipment costs for auditing new invoices."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.models.regression import fit_linear
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.plans.shipping.lines import IS_PRICED
from tallyboard.plans.standard import get_job_locations
from tallyboard.reporting import MODEL_CUTOFF
from tallyboard.sources.tables import Source, Tables

log = logging.getLogger(__name__)

# Parcels and pallets get separate cost-by-weight curves. A weight outside the range a truck can
# carry is a data entry error, and is clamped to that range.
_LOG_WEIGHT = "round(ln(least(greatest(weight, 1), 40000) / 50), 2)"
_FEATURES = {
    "log_weight": _LOG_WEIGHT,
    "curve": f"pow({_LOG_WEIGHT}, 2)",
    "pallet": "is_pallet",
    "pallet_log_weight": f"if(is_pallet, {_LOG_WEIGHT}, 0)",
    "pallet_curve": f"if(is_pallet, pow({_LOG_WEIGHT}, 2), 0)",
}

# A line is flagged for dispute if its total exceeds this multiple of the expected total.
OVERCHARGE_FACTOR = 1.5

# Approximate log of the largest finite double; keeps exp() from overflowing.
_MAX_LOG = 709


def freight_cost_model(
    spark: SparkSession, source: Source, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the total of each line invoiced on or after `cutoff`, training on earlier invoices.

    The model uses log weight and log cost, so location effects are multiplicative and a few
    outlier invoices don't distort the fit.
    """
    predictions = _with_expected_totals(Tables.of(spark, source), cutoff)
    scored = stage_to_parquet(
        predictions.select("tracking_no", "invoice_no", "total", "expected_total")
    )
    metrics = scored.selectExpr(
        "count(*) AS lines",
        "avg(abs(total - expected_total)) AS mean_absolute_error",
        "avg(total) AS mean_total",
    )
    log.info("Freight cost: %s", metrics.first())
    return scored


def freight_overcharge_review(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    factor: float = OVERCHARGE_FACTOR,
) -> DataFrame:
    """Return lines invoiced on or after `cutoff` that exceed `factor` times their expected total.

    Lines loaded more than once are deduplicated; `loaded_rows` counts their occurrences.
    `invoice_excess` sums the excess over all disputed lines on the same invoice.
    """
    tables = Tables.of(spark, source)
    invoice_keys = ["invoice_no", "invoice_date"]
    disputed = stage_to_parquet(
        _with_expected_totals(tables, cutoff)
        .filter(F.col("total") > factor * F.col("expected_total"))
        .groupBy(*tables["shipment"].columns, "expected_total")
        .agg(F.expr("count(*) AS loaded_rows"))
        .select(
            *invoice_keys,
            "tracking_no",
            "weight",
            "total",
            "loaded_rows",
            "expected_total",
        )
        .selectExpr("*", "total - expected_total AS excess")
        .withColumn("invoice", F.concat_ws(" ", *invoice_keys))
    )
    invoices = disputed.groupBy("invoice").agg(F.expr("sum(excess) AS invoice_excess"))
    return join_dimension(disputed, invoices, "invoice").drop("invoice")


def _with_expected_totals(tables: Tables, cutoff: date) -> DataFrame:
    """Return priced lines on or after `cutoff` with their original columns and `expected_total`."""
    lines = tables["shipment"].filter(IS_PRICED)
    before_cutoff = F.col("invoice_date") < cutoff

    def with_location(df: DataFrame) -> DataFrame:
        return join_dimension(df, get_job_locations(tables), "job_id", "left")

    train_df = with_location(lines.filter(before_cutoff)).withColumn(
        "label", F.ln("total")
    )
    scored = fit_linear(train_df, _FEATURES, prior_rows=2).scored(
        with_location(lines.filter(~before_cutoff))
    )
    return scored.selectExpr(
        *lines.columns, f"exp(least(score, {_MAX_LOG})) AS expected_total"
    )
