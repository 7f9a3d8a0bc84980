"""Test the bonus, trend and reconciliation reports against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tallyboard.catalog import JOBS
from tests.support import (
    make_appointment,
    make_job,
    make_location,
    make_payment,
    collect_sorted_rows,
    make_shipment,
)

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
DECEMBER = date(2025, 12, 1)


@pytest.fixture
def report(spark, tables):
    return lambda name, **table_rows: JOBS[name](spark, tables(**table_rows))


def make_sales_tables(*sales: tuple[int, str, int]) -> dict[str, list[dict]]:
    """Build sales tables for locations 2 and 3 from (location ID, deposit date, total) tuples.

    Job IDs are assigned sequentially, starting at 1.
    """
    return {
        "franchisee": [make_location(2), make_location(3)],
        "job": [
            make_job(job_id, location_id, total)
            for job_id, (location_id, _, total) in enumerate(sales, 1)
        ],
        "customer_payment": [
            make_payment(job_id, deposit_date)
            for job_id, (_, deposit_date, _) in enumerate(sales, 1)
        ],
    }


def make_sheet_order(
    order_type: str,
    order_date: str,
    items: str = "1",
    shipped: str = "",
    job_id: int = 1,
) -> dict:
    fields = {"order_type": order_type, "order_date": order_date, "ship_date": shipped}
    return {**fields, "line_items_count": items, "job_id": job_id}


def make_ledger_postings(*postings: tuple) -> list[dict]:
    return [
        {
            "franchisee_id": location_id,
            "booked_on": booked_on,
            "category": category,
            "amount": Decimal(amount),
        }
        for location_id, booked_on, category, amount in postings
    ]


def make_month_close(
    location_id: int, month: date, closed_on: date | None = date(2026, 5, 21)
) -> dict:
    return {"franchisee_id": location_id, "month_start": month, "closed_on": closed_on}


def test_bonus_tier_uses_projected_pace_on_day_141_of_181(report):
    tiers_df = report(
        "bonus_pace_tiers",
        **make_sales_tables(
            (2, "2026-01-01", 5_000_000),
            (3, "2026-05-21", 330_000),
            (2, "2025-12-31", 9_000),
        ),
        refacing_feed=[{"job_id": "1", "sold_at": "2026-03-01", "revenue": "564000"}],
        mfg_sheet=[
            make_sheet_order("Claim", "2/1", "3"),
            make_sheet_order("Job", "2/1", "97"),
        ],
    )
    assert collect_sorted_rows(tiers_df) == [
        ("claim_pct", 3, 3, "beating", 115),
        ("refacing_revenue", 564_000, 724_000, "behind", 85),
        ("system_sales", 5_330_000, pytest.approx(6_842_056.74), "ontrack", 100),
        ("tat_days", None, None, "pending", None),
    ]


def test_scorecard_uses_per_location_rows_and_network_wide_shipping_window(report):
    scorecard_df = report(
        "location_scorecard",
        **make_sales_tables(
            (2, "2026-05-01", 150), (2, "2026-04-01", 100), (3, "2025-01-01", 1)
        ),
        refacing_feed=[{"job_id": " 3 ", "sold_at": "2026-05-20", "revenue": "40"}],
        shipment=[
            make_shipment("2026-05-10", job_id=99),
            make_shipment("2026-04-20", job_id=1),
        ],
    )
    values = {row[:2]: row[2:] for row in collect_sorted_rows(scorecard_df)}
    assert len(values) == 20
    assert values[2, "system_sales"] == (150, 100, 50)
    assert values[3, "system_sales"] == (0, 0, None)
    assert values[3, "refacing_revenue"] == (40, 0, None)
    assert values[2, "cost_per_lb"] == (None, 2, None)


def test_backtest_errors_do_not_cancel_across_locations(report):
    backtest_df = report(
        "pace_backtest",
        **make_sales_tables((2, "2025-01-01", 100), (3, "2025-06-30", 300)),
    )
    metrics_by_day = {
        day: tuple(metrics) for day, *metrics in collect_sorted_rows(backtest_df)
    }
    assert len(metrics_by_day) == 365
    assert metrics_by_day[date(2025, 1, 2)] == (400, 9050, (8950 + 300) / 4)
    assert metrics_by_day[date(2025, 6, 30)] == pytest.approx((400, 400, 0))
    assert metrics_by_day[date(2025, 7, 1)] == (0, 0, None)


def test_appointment_converts_when_customer_buys_within_30_days(report):
    start_times = [
        "2026-02-28",
        "2026-03-01",
        "2026-03-31 18:00",
        "2026-04-01",
        "2026-04-22",
    ]
    conversion_df = report(
        "appointment_to_sale_conversion",
        franchisee=[make_location(2), make_location(3)],
        job=[make_job(1, customer_id=5), make_job(2, customer_id=5)],
        customer_payment=[
            make_payment(1, "2026-03-31 09:00"),
            make_payment(2, "2026-03-31"),
        ],
        appointment=[
            *[
                make_appointment(2, start_time, customer_id=5)
                for start_time in start_times
            ],
            *[
                make_appointment(2, "2026-03-15", customer_id=customer_id)
                for customer_id in (6, 6, None)
            ],
            make_appointment(3, "2026-03-15", customer_id=5),
        ],
    )
    assert [
        (location_id, month.month, *metrics)
        for location_id, month, *metrics in collect_sorted_rows(conversion_df)
    ] == [
        (2, 2, 1, 0, 0),
        (2, 3, 4, 2, 50),
        (2, 4, 1, 0, 0),
        (3, 3, 1, 0, 0),
    ]


def test_turnaround_windows_use_ship_date_and_exclude_invalid_orders(report):
    order_ship_dates = [
        ("5/1", "5/11"),
        ("4/7", "4/21"),
        ("12/30", "2/19"),
        ("5/9", "5/8"),
        ("5/1", ""),
    ]
    orders = [
        make_sheet_order("Job", order_date, shipped=ship_date)
        for order_date, ship_date in order_ship_dates
    ]
    assert collect_sorted_rows(
        report("order_to_ship_turnaround", mfg_sheet=orders)
    ) == [
        ("r30_current", 2, 12, 12, "beating"),
        ("r30_prior", 1, 14, 14, "ontrack"),
        ("ytd", 3, 25, 14, "behind"),
    ]


def test_report_weeks_run_from_wednesday_to_tuesday(report):
    weekly_df = report(
        "weekly_trend_report",
        **make_sales_tables(
            (2, "2025-01-07", 100), (2, "2025-01-08", 150), (2, "2025-01-22", 50)
        ),
        appointment=[make_appointment(2, f"2025-01-{day}") for day in (14, 15, 21)],
    )
    assert weekly_df.count() == 2 * 72
    assert [row[2:] for row in collect_sorted_rows(weekly_df)[:5]] == [
        (100, 0, None, None, None),
        (150, 1, 50, None, None),
        (0, 2, -100, 100, None),
        (50, 0, None, -100, 75),
        (0, 0, -100, None, 50),
    ]


def test_repeated_billing_requires_multiple_distinct_invoices(report):
    billings = [("A", 1, 30.0), ("A", 1, 30.0), ("A", 2, 45.0), ("A", 3, math.nan)]
    billings += [("B", 1, 9.0), ("B", 1, 9.0), (None, 1, 5.0), (None, 2, 5.0)]
    shipments = [
        make_shipment(
            invoiced=f"2026-05-0{invoice_no}",
            tracking_no=tracking_no,
            invoice_no=invoice_no,
            total=total,
        )
        for tracking_no, invoice_no, total in billings
    ]
    assert collect_sorted_rows(
        report("repeated_freight_billing", shipment=shipments)
    ) == [("A", 3, 4, date(2026, 5, 1), date(2026, 5, 3), 75, 30)]


def test_refacing_feed_is_reconciled_against_jobs_with_at_least_five_fronts(report):
    job_lines = [(1, "door", 3), (1, " Drawer", 2), (2, "door", 6), (2, "door", -2)]
    job_lines += [(2, "door hinge", 9), (3, "door", 5), (4, "drawer", 5)]
    findings_df = report(
        "refacing_feed_reconciliation",
        job_line=[
            dict(zip(("job_id", "product_kind", "quantity"), line))
            for line in job_lines
        ],
        refacing_feed=[
            {"job_id": raw_job_id}
            for raw_job_id in ("2", "3", " 003", "4", "9", "J-1", "TOTAL")
        ],
    )
    assert collect_sorted_rows(findings_df) == [
        (1, 5, 0, "not_listed"),
        (2, 4, 1, "not_qualifying"),
        (3, 5, 2, "listed_repeatedly"),
        (9, 0, 1, "not_qualifying"),
    ]


def test_lead_time_reconciliation_reports_first_matching_finding_per_row(report):
    columns = ("job_id", "install_date", "days_deposit_to_install", "under_10_weeks")
    day_70 = date(2026, 3, 12)
    rows = [(1, day_70, "70", "N"), (1, day_70, "70", "Y"), (1, day_70, "69", "N")]
    rows += [
        (1, date(2025, 12, 31), "1", "Y"),
        (2, day_70, "5", "Y"),
        (2, day_70, "n/a", "Y"),
    ]
    findings_df = report(
        "lead_time_reconciliation",
        customer_payment=[
            make_payment(1, "2026-01-01 23:00"),
            make_payment(2, "2026-01-01", active="n"),
        ],
        lead_time_feed=[dict(zip(columns, row)) for row in rows],
    )
    assert collect_sorted_rows(
        findings_df, "finding", "reported_days", "derived_days"
    ) == [
        ("days_differ", 69, 70),
        ("flag_differs", 70, 70),
        ("install_first", 1, -1),
        ("no_deposit", 5, None),
    ]


def test_invoice_reconciliation_allows_half_cent_tolerance_per_line(report):
    surcharges = [{"amount": 4.0}, None, {"amount": math.inf}]
    totals = (14.004, 16.5, 13.0, None)
    shipments = [
        make_shipment(total=total, base_freight=10.0, surcharges=surcharges)
        for total in totals
    ]
    (invoice,) = collect_sorted_rows(
        report("invoice_total_reconciliation", shipment=shipments)
    )
    assert invoice[2:] == pytest.approx((4, 43.504, 56, 1, 2, 2.5))


def test_margins_include_only_closed_months_and_reset_each_half_year(report):
    postings = [(2, DECEMBER, "revenue", 50), (2, JANUARY, " Revenue\t", 100)]
    postings += [
        (2, date(2026, 1, 31), category, -20)
        for category in ("payroll tax", None, "?", "TAX")
    ]
    postings += [(2, FEBRUARY, "rent", -30), (3, JANUARY, "revenue", 100)]
    postings += [(3, FEBRUARY, "rent", -9)]
    month_closes = [
        make_month_close(2, month) for month in (DECEMBER, JANUARY, JANUARY, FEBRUARY)
    ]
    month_closes += [
        make_month_close(3, JANUARY),
        make_month_close(3, FEBRUARY, date(2026, 5, 22)),
        make_month_close(1, JANUARY),
    ]
    margins_df = report(
        "monthly_ebitda_margin",
        franchisee=[make_location(1), make_location(2), make_location(3)],
        pnl_line=make_ledger_postings(
            *postings, (1, JANUARY, "revenue", 7), (2, None, "revenue", 7)
        ),
        pnl_close=month_closes,
    )
    assert set(collect_sorted_rows(margins_df)) == {
        (2, DECEMBER, 50, 50, 100, 100),
        (2, JANUARY, 100, 40, 40, 40),
        (2, FEBRUARY, 0, -30, None, 10),
        (3, JANUARY, 100, 100, 100, 100),
        (None, DECEMBER, 50, 50, 100, 100),
        (None, JANUARY, 200, 140, 70, 70),
        (None, FEBRUARY, 0, -30, None, 55),
    }


def test_weighted_bonus_excludes_pending_metrics(report):
    weights = [("ebitda_margin", "overall", 99), ("ebitda_margin", "overall", 20)]
    weights += [("system_sales", "overall", 30), ("tat_days", "operations", 10)]
    weights += [("claim_pct", "operations", 40)]
    payouts_df = report(
        "weighted_bonus_payout",
        **make_sales_tables((2, "2026-03-01", 100)),
        mfg_sheet=[make_sheet_order("Job", "3/1", items="", shipped="3/21")],
        pnl_line=make_ledger_postings(
            (2, JANUARY, "revenue", 200), (2, JANUARY, "rent", -170)
        ),
        pnl_close=[make_month_close(2, JANUARY)],
        bonus_weight=[
            {
                "id": weight_id,
                "period_start": JANUARY,
                "metric": metric,
                "bucket": bucket,
                "weight_pct": weight_pct,
            }
            for weight_id, (metric, bucket, weight_pct) in enumerate(weights)
        ],
    )
    assert set(collect_sorted_rows(payouts_df)) == {
        (None, 15, 23, 8.5, 31.5, 60),
        (2, 15, 23, 0, 23, 20),
        (3, None, 0, 0, 0, 0),
    }
