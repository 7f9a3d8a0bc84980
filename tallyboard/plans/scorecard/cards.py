"""Display text for the dashboard cards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.display import (
    format_change,
    or_dash,
    format_ship_date_range,
    tier_text,
)
from tallyboard.operators.windows import Calendar
from tallyboard.plans.bonus.targets import NETWORK_TARGETS, Targets
from tallyboard.plans.scorecard.assembly import (
    compute_section_metrics,
    network_scorecard,
)
from tallyboard.plans.scorecard.kpis import KPIS, PENDING_KPI, SECTIONS
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

CARD_TEXT_COLUMNS = ("value_text", "change_text", "tier_text", "ship_span")


def with_card_text(scorecard: DataFrame) -> DataFrame:
    """Add `CARD_TEXT_COLUMNS` to scored rows. Columns that do not apply to a card are null."""
    kpi_col = F.col("kpi")
    shipping_kpis = [
        kpi.name for s in SECTIONS if s.name == "shipping" for kpi in s.kpis
    ]
    value_exprs = [
        F.when(kpi_col == kpi.name, kpi.show("current_value")) for kpi in KPIS
    ]
    return scorecard.withColumns(
        {
            "value_text": or_dash(F.coalesce(*value_exprs)),
            "change_text": F.when(
                kpi_col != PENDING_KPI.name, format_change("change_pct", "change_state")
            ),
            "tier_text": tier_text("bonus_tier"),
            "ship_span": F.when(
                kpi_col.isin(shipping_kpis),
                or_dash(format_ship_date_range("first_ship", "last_ship")),
            ),
        }
    )


def dashboard_card_text(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    period: Period | None = None,
    targets: Targets = NETWORK_TARGETS,
) -> DataFrame:
    """Return the value, change, bonus tier and ship date range text for each network card."""
    calendar = Calendar.on(as_of, period)
    metrics = compute_section_metrics(Tables.of(spark, source), calendar)
    scorecard = network_scorecard(spark, metrics, calendar, targets)
    return with_card_text(scorecard).select("kpi", *CARD_TEXT_COLUMNS)
