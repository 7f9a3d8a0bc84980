"""Standard filters, defined once so that every report applies them consistently.

String comparisons are case-sensitive, and nulls fail every predicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import full_name
from tallyboard.operators.joins import join_dimension, prefilter_by_batch_keys
from tallyboard.sources.tables import Tables

# IDs that have a fixed meaning in the operational database.
INTERNAL_LOCATION_ID = 1
DELETED_STATUS = 19
NEW_ORDER_TYPE = 1
DESIGN_APPOINTMENT_TYPES = (4, 30)

# Ordered rules that map each exclusion reason to the predicate a row must satisfy to be kept.
LOCATION_RULES = {
    "location_inactive": "active = 'y'",
    "location_excluded": "exclude_from_reports = 'n'",
    "internal": f"id <> {INTERNAL_LOCATION_ID}",
    "test_site": "NOT (contains(display_name, 'Test') OR contains(display_name, 'Training'))",
}
JOB_RULES = {
    "job_inactive": "active = 'y'",
    "deleted": f"current_status_id <> {DELETED_STATUS}",
}
NEW_ORDER_RULES = {**JOB_RULES, "not_new": f"job_type_id = {NEW_ORDER_TYPE}"}


def _filter_by_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    return df.filter(" AND ".join(rules.values()))


def reportable_locations(tables: Tables) -> DataFrame:
    """Return the `franchisee_id` and `display_name` of locations that pass `LOCATION_RULES`."""
    locations_df = _filter_by_rules(tables["franchisee"], LOCATION_RULES)
    return locations_df.selectExpr("id AS franchisee_id", "display_name")


def filter_to_reportable_locations(facts_df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the fact rows whose `franchisee_id` is a reportable location.

    Spark estimates an inner join's size as the product of both sides, but a semi-join's as its left
    side. A small batch keeps its small estimate, so a later join can avoid shuffling a large table.
    """
    locations_df = reportable_locations(tables).select("franchisee_id")
    return join_dimension(facts_df, locations_df, "franchisee_id", "left_semi")


def get_active_jobs(tables: Tables) -> DataFrame:
    """Return active, non-deleted jobs of any type and location, keyed by `job_id`."""
    return _filter_by_rules(tables["job"], JOB_RULES).withColumnRenamed("id", "job_id")


def get_new_orders(tables: Tables) -> DataFrame:
    """Return active, non-deleted new orders at any location, keyed by `job_id`."""
    return _filter_by_rules(tables["job"], NEW_ORDER_RULES).withColumnRenamed(
        "id", "job_id"
    )


def get_eligible_payments(tables: Tables) -> DataFrame:
    """Return active, included payments that have a date and a `job_id`."""
    return tables["customer_payment"].filter(
        "active = 'y' AND include_flag = 'y' AND job_id IS NOT NULL AND date_added IS NOT NULL"
    )


def get_deposit_dates(tables: Tables) -> DataFrame:
    """Return the first payment date of each `job_id` as `day`.

    Requires the full payment history: filtering by date first could misclassify an instalment as
    a deposit. If a materialized `first_deposit` table is provided, payments are not read.
    """
    if tables.is_given("first_deposit"):
        return tables["first_deposit"].selectExpr(
            "job_id", "date(first_payment) AS day"
        )
    return (
        get_eligible_payments(tables)
        .groupBy("job_id")
        .agg(F.expr("date(min(date_added)) AS day"))
    )


def build_sales_facts(
    tables: Tables, deposits_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per new order with a deposit at a reportable location.

    `day` is the deposit date. `jobs` (always 1) and `sales_total` (0 for a null order total) are
    additive measures. Pass `deposits_df` to use materialized dates instead of `get_deposit_dates`.
    """
    orders_df = filter_to_reportable_locations(
        get_new_orders(tables), tables
    ).selectExpr(
        "job_id",
        "franchisee_id",
        "customer_id",
        "date(date_added) AS sold_day",
        "1L AS jobs",
        "coalesce(order_total, 0) AS sales_total",
    )
    return orders_df.join(
        get_deposit_dates(tables) if deposits_df is None else deposits_df, "job_id"
    )


def get_design_bookings(tables: Tables) -> DataFrame:
    """Return active design appointment bookings at any location, including cancelled ones."""
    return tables["appointment"].filter(
        f"appointment_type_id IN {DESIGN_APPOINTMENT_TYPES} AND active = 'y'"
    )


def design_appointments(tables: Tables) -> DataFrame:
    """Return non-cancelled design appointments at reportable locations.

    `day` is the start date, and `appointments` (always 1) is an additive measure.
    """
    appointments_df = get_design_bookings(tables).filter("cancelled = 'n'")
    return filter_to_reportable_locations(appointments_df, tables).selectExpr(
        "id AS appointment_id",
        "franchisee_id",
        "siteuser_id",
        "customer_id",
        "date_added AS booked_at",
        "date(date_and_time_starts) AS day",
        "1L AS appointments",
    )


def get_active_designers(tables: Tables) -> DataFrame:
    """Return the `siteuser_id` and `designer` display name of each active staff member."""
    staff_df = tables["siteuser"].filter("active = 'y'")
    return staff_df.select("id", full_name("firstname", "lastname")).toDF(
        "siteuser_id", "designer"
    )


def get_job_locations(tables: Tables) -> DataFrame:
    """Return an unfiltered `job_id` to `franchisee_id` lookup to map feed rows to locations."""
    return tables["job"].selectExpr("id AS job_id", "franchisee_id")


def prune_jobs_to_batch(batch_df: DataFrame, tables: Tables) -> Tables:
    """Return `tables` with `job` prefiltered by a cached batch's job IDs; extra rows may remain."""
    return tables.replacing(
        job=prefilter_by_batch_keys(
            tables["job"], batch_df.selectExpr("job_id AS id"), "id"
        )
    )
