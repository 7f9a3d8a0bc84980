"""Freight cost drivers: surcharges, weight and packaging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.dates import parse_iso_date, trunc_to_month
from tallyboard.functions.numbers import (
    finite_or_null,
    finite_or_zero,
    percent,
    positive_or_null,
)
from tallyboard.functions.text import label
from tallyboard.operators.medians import exact_median
from tallyboard.operators.reuse import checkpoint_dataframe, stage_to_parquet
from tallyboard.plans.shipping.lines import is_fuel, get_priced_lines, surcharge_sum
from tallyboard.sources.tables import Source, Tables

WEIGHT_BAND_LBS = 50
MAX_WEIGHT_BAND_LBS = 1000

# Limits the rank error of percentile_approx to 0.1% of the row count.
_SKETCH_ACCURACY = 1000


def shipment_surcharge_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split each invoice line's surcharges into fuel and non-fuel amounts, without a shuffle."""
    lines = Tables.of(spark, source)["shipment"].select(
        "tracking_no",
        "invoice_no",
        "total",
        F.expr("coalesce(array_size(array_compact(surcharges)), 0) AS entries"),
        surcharge_sum(fuel=True).alias("fuel_amount"),
        surcharge_sum(fuel=False).alias("other_amount"),
    )
    return lines.withColumn(
        "other_pct", percent("other_amount", positive_or_null(finite_or_null("total")))
    )


def surcharge_type_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate surcharges by invoice month and type, with each type's share of the monthly bill.

    A line is counted only at its first entry of each type, which avoids a line ID and a distinct
    count. Its total is attributed to its first entry overall, so the same scan yields the monthly bill.
    """
    lines = Tables.of(spark, source)["shipment"].withColumn(
        "month_start", trunc_to_month("invoice_date")
    )
    totals_by_type = (
        lines.withColumn("charges", F.array_compact("surcharges"))
        .withColumn(
            "types", F.transform("charges", lambda entry: label(entry["charge_type"]))
        )
        .selectExpr("*", "posexplode_outer(types) AS (position, charge_type)")
        .groupBy("month_start", "charge_type")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr(
                "count_if(array_position(types, charge_type) = position + 1) AS shipments"
            ),
            F.sum(finite_or_zero(F.expr("charges[position].amount"))).alias("amount"),
            F.sum(
                F.when(F.expr("coalesce(position, 0) = 0"), finite_or_null("total"))
            ).alias("totals"),
        )
        .selectExpr("*", "sum(totals) OVER (PARTITION BY month_start) AS billed")
    )
    return totals_by_type.filter("charge_type IS NOT NULL").select(
        "month_start",
        "charge_type",
        is_fuel(F.col("charge_type")).alias("is_fuel"),
        "entries",
        "shipments",
        "amount",
        percent("amount", positive_or_null("billed")).alias("cost_share_pct"),
    )


def freight_cost_by_weight_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pallet and parcel cost per pound by weight band, to show the break-even weight."""
    band_expr = f"int(least(weight, {MAX_WEIGHT_BAND_LBS})) div {WEIGHT_BAND_LBS} * {WEIGHT_BAND_LBS}"
    lines = get_priced_lines(Tables.of(spark, source)).selectExpr(
        "*", f"int({band_expr}) AS band_start"
    )
    group_keys = ["band_start", "is_pallet"]
    lines = stage_to_parquet(lines.select(*group_keys, "total", "weight"))
    totals = checkpoint_dataframe(
        lines.groupBy(*group_keys).agg(
            F.expr("count(*) AS shipments"),
            F.expr("sum(total) / sum(weight) AS cost_per_lb"),
        )
    )
    costs = lines.selectExpr(*group_keys, "total / weight AS cost")
    max_group_size = totals.agg(F.max("shipments")).first()[0]
    medians = exact_median(costs, "cost", group_keys, largest_group=max_group_size)
    return totals.join(
        medians.withColumnRenamed("median", "median_cost_per_lb"), group_keys
    )


def approx_cost_per_lb_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate monthly percentiles of line cost per pound, to spot overpriced freight."""
    percentiles_expr = f"percentile_approx(line_cost_per_lb, array(0.05D, 0.5D, 0.95D), {_SKETCH_ACCURACY})"
    return (
        get_priced_lines(Tables.of(spark, source))
        .withColumn("day", evaluate_once(parse_iso_date("ship_date")))
        .filter("day IS NOT NULL")
        .groupBy(trunc_to_month("day").alias("month_start"), "is_pallet")
        .agg(F.expr("count(*) AS shipments"), F.expr(f"{percentiles_expr} AS cuts"))
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p05", "cuts[1] AS p50", "cuts[2] AS p95"
        )
    )
