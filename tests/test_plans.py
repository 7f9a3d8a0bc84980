"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tallyboard.catalog import JOBS
from tallyboard.operators.joins import fits_broadcast, join_dimension
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.operators.windows import Calendar
from tallyboard.plans.sales import incremental
from tallyboard.plans.scopes import NETWORK_AND_LOCATIONS
from tallyboard.plans.scorecard.assembly import location_scorecards
from tallyboard.plans.shipping import latest_billing
from tallyboard.plans.standard import design_appointments
from tallyboard.reporting import AS_OF, HISTORY_START
from tallyboard.sources.tables import Tables
from tests.support import assert_matches_sql

FEEDS = ("lead_time_feed", "refacing_feed", "mfg_sheet", "shipment")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_card_text",
        "top_designers",
        "top_locations_history",
        "appointment_to_sale_conversion",
        "rolling_lead_time_by_location",
        "sales_restatements",
        "shipping_history_as_invoiced",
        "sales_by_location_code",
        "location_bonus_tiers",
        "bonus_tier_spells",
    ],
)
def test_range_and_substring_matching_avoids_cross_joins(spark, sample, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_each_source_is_scanned_once_for_all_days_and_locations(spark, sample, plan_of):
    calendar = Calendar.working_days(HISTORY_START, AS_OF)
    plan = plan_of(
        location_scorecards(Tables(spark, sample), calendar, NETWORK_AND_LOCATIONS)
    )
    for table in ("customer_payment", "appointment", *FEEDS):
        assert len(find_table_scans(plan, table)) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(JOBS["dashboard_card_text"](spark, sample))
    for table, pushed_filter, pruned_column in [
        ("customer_payment", "EqualTo(include_flag,y)", "amount"),
        ("job", "EqualTo(job_type_id,1)", "customer_id"),
        (
            "appointment",
            "GreaterThanOrEqual(date_and_time_starts,2026-05-14",
            "siteuser_id",
        ),
        ("lead_time_feed", "GreaterThanOrEqual(install_date,2026-03-22)", "job_id"),
        ("refacing_feed", "GreaterThanOrEqual(sold_at,2026-01-01)", "export_id"),
        ("shipment", "LessThanOrEqual(ship_date,2026-05-21)", "tracking_no"),
    ]:
        (scan,) = find_table_scans(plan, table)
        assert pushed_filter in scan and pruned_column not in scan
    assert "notes" not in find_table_scans(plan, "mfg_sheet")[0]


@pytest.mark.parametrize(
    "module, name, table, recent",
    [
        (
            incremental,
            "first_deposit_merge",
            "customer_payment",
            "entered_at >= '2026-05-18'",
        ),
        (
            latest_billing,
            "shipment_invoice_upsert",
            "shipment",
            "invoice_date >= '2026-05-18'",
        ),
    ],
)
def test_small_filtered_batch_prunes_target_table(
    spark,
    sample,
    output,
    plan_of,
    small_broadcasts,
    monkeypatch,
    module,
    name,
    table,
    recent,
):
    JOBS[name](spark, sample, output)
    plans, inputs = [], Tables(spark, sample)
    monkeypatch.setattr(
        module, "upsert", lambda _, changes, key: plans.append(plan_of(changes))
    )
    JOBS[name](spark, inputs.replacing(**{table: inputs[table].filter(recent)}), output)
    (target_scan,) = [node for node in plans[0].split("\n\n") if f"{output}/" in node]
    assert (
        "GreaterThanOrEqual" in target_scan and "BroadcastHashJoin LeftSemi" in plans[0]
    )


@pytest.mark.parametrize(
    "name", ["stream_system_sales", "stream_invoice_dedup", "stream_anchored_shipping"]
)
def test_table_pruning_preserves_streaming_results(
    spark, sample, small_broadcasts, name
):
    assert_matches_sql(JOBS[name](spark, sample), sample, name)


def test_double_entry_audit_shuffles_only_digests(spark, sample, plan_of):
    nodes = plan_of(JOBS["double_entry_audit"](spark, sample)).split("\n\n")
    shuffles = [node for node in nodes if "hashpartitioning" in node]
    assert len(shuffles) == 6 and all("Input [2]: [" in node for node in shuffles)


@pytest.mark.parametrize(
    "name, further_scans",
    [("freight_cost_by_weight_band", 0), ("surcharge_type_breakdown", 1)],
)
def test_freight_reports_scan_shipments_once(
    spark, sample, plan_of, name, further_scans
):
    plan = plan_of(JOBS[name](spark, sample))
    assert (
        len(find_table_scans(plan, "shipment")) == further_scans
        and "to_json" not in plan
    )


def test_rankings_apply_partial_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(JOBS["top_designers_per_location"](spark, sample))
    assert re.search(r"rank\(.*\), 3, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "location_scorecard",
        "standard_filter_audit",
        "lead_time_reconciliation",
        "designer_name_collisions",
        "remake_chain_roots",
        "stream_appointment_outlook",
        "stream_top_designers",
    ],
)
def test_results_match_with_broadcasts_disabled(spark, awkward, no_broadcasts, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, name)


def test_small_appointment_batch_does_not_shuffle_large_staff_table(
    spark, sample, plan_of
):
    tables = Tables(spark, sample)
    staff_df = spark.range(50_000_000).toDF("siteuser_id")
    batch_tables = tables.replacing(
        appointment=stage_to_parquet(tables["appointment"].limit(10_000))
    )
    assert not fits_broadcast(staff_df)
    plan = plan_of(
        join_dimension(design_appointments(batch_tables), staff_df, "siteuser_id")
    )
    assert "hashpartitioning" not in plan
