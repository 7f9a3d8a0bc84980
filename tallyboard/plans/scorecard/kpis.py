"""Scorecard KPI definitions: source metric, display format and whether lower is better."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from tallyboard.functions import display
from tallyboard.operators import windows
from tallyboard.operators.windows import Calendar, DateWindow
from tallyboard.plans.appointments.outlook import appointments_by_window
from tallyboard.plans.installs.lead_time import lead_time_by_window
from tallyboard.plans.manufacturing.claims import MIN_LINE_ITEMS, claims_by_window
from tallyboard.plans.refacing.exports import refacing_by_window
from tallyboard.plans.sales.totals import sales_by_window
from tallyboard.plans.scopes import Scope
from tallyboard.plans.shipping.kpis import shipping_by_window
from tallyboard.sources.tables import Tables


@dataclass(frozen=True)
class Kpi:
    """A KPI shown on one card. With no input rows, a `summed` KPI is 0 and any other is null."""

    name: str
    title: str
    show: Callable[[str], Column]
    summed: bool = False
    lower_is_better: bool = False
    column: str | None = None

    @property
    def measure(self) -> str:
        """The column that holds this KPI in its section's windowed metrics."""
        return self.column or self.name


@dataclass(frozen=True)
class Section:
    """A group of KPIs computed in a single pass over one source.

    `details` are additional SQL aggregates over the section's windows, added to each KPI row.
    """

    name: str
    measure: Callable[[Tables, Calendar, Scope], DataFrame]
    current: DateWindow
    prior: DateWindow
    kpis: Sequence[Kpi]
    details: Sequence[str] = ()


SECTIONS = (
    Section(
        "sales",
        sales_by_window,
        windows.R30_CURRENT,
        windows.R30_PRIOR,
        [
            Kpi(
                "system_sales",
                "System sales",
                display.dollars,
                summed=True,
                column="sales_total",
            )
        ],
    ),
    Section(
        "appointments",
        appointments_by_window,
        windows.NEXT7,
        windows.PREV7,
        [Kpi("appointments", "Design appointments", display.count_text, summed=True)],
    ),
    Section(
        "refacing",
        refacing_by_window,
        windows.R7_CURRENT,
        windows.R7_PRIOR,
        [
            Kpi(
                "refacing_revenue",
                "Refacing revenue",
                display.short_dollars,
                summed=True,
            ),
            Kpi("refacing_jobs", "Refacing jobs", display.count_text, summed=True),
        ],
    ),
    Section(
        "lead_time",
        lead_time_by_window,
        windows.R30_CURRENT,
        windows.R30_PRIOR,
        [
            Kpi(
                "median_days",
                "Median wait",
                display.weeks_and_days,
                lower_is_better=True,
            ),
            Kpi(
                "under_10_weeks_pct",
                "Installed in under ten weeks",
                display.percent_text,
            ),
        ],
    ),
    Section(
        "claims",
        claims_by_window,
        windows.R30_CURRENT,
        windows.R30_PRIOR,
        [
            Kpi(
                "claim_pct",
                "Line items claimed",
                partial(display.percent_text, decimals=2),
                lower_is_better=True,
            )
        ],
        [
            f"count_if(window_name <> 'ytd' AND total_items >= {MIN_LINE_ITEMS}) < 2 AS insufficient"
        ],
    ),
    Section(
        "shipping",
        shipping_by_window,
        windows.R14_CURRENT,
        windows.R14_PRIOR,
        [
            Kpi(
                "cost_per_lb",
                "Cost per pound",
                partial(display.dollars, decimals=2),
                lower_is_better=True,
            ),
            Kpi("pallet_pct", "Shipped on pallets", display.percent_text),
            Kpi(
                "surcharge_pct",
                "Non-fuel surcharges",
                display.percent_text,
                lower_is_better=True,
            ),
        ],
        [
            "min(first_ship) FILTER (WHERE window_name = 'r14_current') AS first_ship",
            "max(last_ship) FILTER (WHERE window_name = 'r14_current') AS last_ship",
        ],
    ),
)

# Placeholder bonus metric: it has a card, but no value on the board yet.
PENDING_KPI = Kpi(
    "tat_days", "Order to ship", display.weeks_and_days, lower_is_better=True
)

MEASURED_KPIS = tuple(kpi for section in SECTIONS for kpi in section.kpis)
KPIS = (*MEASURED_KPIS, PENDING_KPI)
