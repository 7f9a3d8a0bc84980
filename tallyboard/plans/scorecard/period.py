"""KPIs over an arbitrary date range, for ad hoc analysis outside the fixed reporting windows."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.windows import within
from tallyboard.plans.installs.lead_time import (
    build_daily_histograms,
    lead_time_aggregates,
)
from tallyboard.plans.manufacturing.claims import (
    ITEM_COUNT_COLUMNS,
    claim_pct,
    with_item_counts,
)
from tallyboard.plans.manufacturing.sheet import sheet_rows
from tallyboard.plans.refacing.exports import REFACING_MEASURES, get_refacing_sales
from tallyboard.plans.scorecard.kpis import SECTIONS
from tallyboard.plans.shipping.lines import (
    LINE_MEASURES,
    cost_per_lb,
    get_shipped_lines,
    pallet_pct,
    surcharge_pct,
)
from tallyboard.plans.standard import design_appointments, build_sales_facts
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables


def kpis_for_period(
    spark: SparkSession,
    source: Source,
    period: Period | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the network's ten measured KPIs for `period` (default: the month before `as_of`).

    For a period with no data, sums are 0 and the ratios and median are null. Shipping uses the
    period as given, without an anchor date. Missing years in sheet dates are inferred from `as_of`.
    """
    period = period or Period.month(as_of.replace(day=1) - timedelta(1))
    totals = _compute_section_totals(Tables.of(spark, source), period, as_of)
    section_dfs = [
        totals[section.name]
        .select(
            *[F.col(kpi.measure).cast("double").alias(kpi.name) for kpi in section.kpis]
        )
        .unpivot([], None, "kpi", "kpi_value")
        for section in SECTIONS
    ]
    bounds = [
        F.lit(period.start).alias("start_date"),
        F.lit(period.end).alias("end_date"),
    ]
    return reduce(DataFrame.union, section_dfs).select(*bounds, "*")


def _compute_section_totals(
    tables: Tables, period: Period, as_of: date
) -> dict[str, DataFrame]:
    """Return a single-row DataFrame of aggregates for each scorecard section."""
    appointments = design_appointments(tables).filter(within(period))
    orders = sheet_rows(tables, as_of).filter(
        F.isnull("rejected_for") & within(period, "order_day")
    )
    item_totals = with_item_counts(orders).agg(*sum_columns(*ITEM_COUNT_COLUMNS))
    freight_totals = get_shipped_lines(tables, period).agg(*sum_columns(*LINE_MEASURES))
    return {
        "sales": build_sales_facts(tables)
        .filter(within(period))
        .agg(*sum_columns("sales_total")),
        "appointments": appointments.agg(*sum_columns("appointments")),
        "refacing": get_refacing_sales(tables, period).agg(
            *sum_columns(*REFACING_MEASURES)
        ),
        "lead_time": build_daily_histograms(tables, period).agg(
            *lead_time_aggregates()
        ),
        "claims": item_totals.withColumn("claim_pct", claim_pct()),
        "shipping": freight_totals.select(cost_per_lb(), pallet_pct(), surcharge_pct()),
    }
