"""Compute the daily board's parts concurrently, isolating read failures to the affected parts."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.concurrency import once, run_concurrently
from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.operators.windows import Calendar
from tallyboard.plans.appointments.designers import rank_top_designers
from tallyboard.plans.appointments.outlook import (
    appointments_by_window,
    filter_to_outlook_bookings,
    top_locations,
)
from tallyboard.plans.scopes import NETWORK, Scope
from tallyboard.plans.scorecard.kpis import SECTIONS
from tallyboard.sources.tables import Tables, describe_read_failure

PlanBuilders = dict[str, Callable[[], DataFrame]]


def build_daily_plans(
    tables: Tables, calendar: Calendar, scope: Scope = NETWORK
) -> PlanBuilders:
    """Return plan builders for every section and for the location and designer rankings.

    The three appointment-based plans share a single scan.
    """
    (as_of,) = calendar.days

    @once
    def get_outlook_tables() -> Tables:
        try:
            return filter_to_outlook_bookings(tables, as_of)
        except Exception as error:
            if describe_read_failure(error) is None:
                raise
            # Fall back to separate scans, so a plan fails only if the data it needs is unreadable.
            return tables

    section_plans = {
        s.name: partial(s.measure, tables, calendar, scope) for s in SECTIONS
    }
    return section_plans | {
        "appointments": lambda: appointments_by_window(
            get_outlook_tables(), calendar, scope
        ),
        "top_locations": lambda: top_locations(
            tables.spark, get_outlook_tables(), as_of
        ),
        "top_designers": lambda: rank_top_designers(get_outlook_tables(), as_of, scope),
    }


def compute_available_parts(
    spark: SparkSession, plans: Mapping[str, Callable[[], DataFrame]]
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Run all plans concurrently and return the results and failure reasons, keyed by plan name.

    Only read failures are tolerated: a source that is missing, corrupt or lacks a required column.
    Any other exception is re-raised.
    """
    results, read_failures = {}, {}

    def run_plan(name: str) -> None:
        try:
            results[name] = checkpoint_dataframe(plans[name]())
        except Exception as error:
            if (reason := describe_read_failure(error)) is None:
                raise
            read_failures[name] = reason

    run_concurrently(spark, *[partial(run_plan, name) for name in plans])
    return results, read_failures
