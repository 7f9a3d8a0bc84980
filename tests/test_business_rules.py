"""Test KPI business rules on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

from tallyboard.operators.windows import Calendar
from tallyboard.plans.appointments.designers import top_designers
from tallyboard.plans.appointments.outlook import (
    design_appointment_counts,
    top_locations,
    top_locations_history,
)
from tallyboard.plans.bonus.tiers import bonus_tier_gaps
from tallyboard.plans.installs.export import lead_time_export
from tallyboard.plans.installs.lead_time import sold_to_install_summary
from tallyboard.plans.locations.codes import location_code_lookup
from tallyboard.plans.manufacturing.claims import claim_rate_windows, claims_by_window
from tallyboard.plans.quality.repeats import double_entry_audit
from tallyboard.plans.refacing.exports import refacing_summary
from tallyboard.plans.sales.history import sales_restatements
from tallyboard.plans.sales.totals import system_sales_windows
from tallyboard.plans.scopes import NETWORK_AND_LOCATIONS
from tallyboard.plans.scorecard.period import kpis_for_period
from tallyboard.plans.shipping.kpis import shipping_summary
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Tables
from tallyboard.sources.versioned import VersionedTable
from tests.support import (
    make_appointment,
    make_job,
    make_location,
    make_payment,
    make_person,
    collect_sorted_rows,
    make_shipment,
)


def test_sale_is_dated_by_first_qualifying_payment(spark, tables):
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(job_id, total=10**job_id) for job_id in range(1, 5)],
        customer_payment=[
            make_payment(1, "2025-12-01"),
            make_payment(1, "2026-05-20"),
            make_payment(2, "2025-12-01", include_flag="n"),
            make_payment(2, "2026-05-21 23:59:59.999999"),
            make_payment(3, "2026-04-21"),
            make_payment(3, "2026-04-21"),
            make_payment(4, "2026-05-20", active=None),
        ],
    )
    assert collect_sorted_rows(
        system_sales_windows(spark, source), "window_name", "jobs", "sales_total"
    ) == [
        ("r30_current", 2, 1100),
        ("r30_prior", 1, 1000),
        ("ytd", 2, 1100),
    ]


def test_sales_exclude_internal_test_and_deleted_jobs(spark, tables):
    locations = [make_location(1), make_location(2), make_location(3, "Test Elm")]
    locations += [make_location(4, "test"), make_location(5, None)]
    jobs = [
        make_job(location_id, at=location_id, total=10**location_id)
        for location_id in range(1, 6)
    ]
    jobs += [
        make_job(6, current_status_id=19),
        make_job(7, current_status_id=None),
        make_job(8, job_type_id=2),
    ]
    source = tables(
        franchisee=locations,
        job=jobs,
        customer_payment=[make_payment(n, "2026-05-20") for n in range(9)],
    )
    assert (2, 10_100) in collect_sorted_rows(
        system_sales_windows(spark, source), "jobs", "sales_total"
    )


def test_sales_total_is_exact_beyond_input_decimal_precision(spark, tables):
    max_order_total = Decimal("9999999999999999.99")
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(job_id, total=max_order_total) for job_id in range(30)],
        customer_payment=[make_payment(job_id, "2026-05-20") for job_id in range(30)],
    )
    assert (30 * max_order_total,) in collect_sorted_rows(
        system_sales_windows(spark, source), "sales_total"
    )


def test_late_arriving_deposit_restates_earlier_days(spark, tables):
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(1)],
        customer_payment=[
            make_payment(1, "2026-03-10"),
            make_payment(1, "2026-02-01", entered="2026-03-20"),
        ],
    )
    restated = dict(
        sales_restatements(spark, source).select("as_of", "restated").collect()
    )
    days = [
        date(2026, month, day)
        for month, day in [(1, 31), (2, 1), (3, 5), (3, 19), (3, 20)]
    ]
    assert [restated[day] for day in days] == [0, 100, 0, -100, 0]


def test_appointment_weeks_begin_and_end_at_midnight(spark, tables):
    start_times = ["05-13 23:59:59", "05-14 00:00", "05-21 00:00"]
    start_times += ["05-27 23:59:59.999999", "05-28 00:00"]
    source = tables(
        franchisee=[make_location(2)],
        appointment=[make_appointment(2, f"2026-{start}") for start in start_times],
    )
    assert collect_sorted_rows(design_appointment_counts(spark, source)) == [
        ("next7", 2),
        ("prev7", 1),
    ]


def test_top_locations_returns_eight_rows_and_breaks_name_ties_by_id(spark, tables):
    source = tables(
        franchisee=[make_location(location_id) for location_id in range(2, 11)],
        appointment=[make_appointment(location_id) for location_id in range(2, 11)],
    )
    actual = collect_sorted_rows(
        top_locations(spark, source), "franchisee_id", "list_position"
    )
    assert actual == [(position + 1, position) for position in range(1, 9)]


def test_top_n_limit_is_configurable(spark, tables):
    source = tables(
        franchisee=[make_location(2), make_location(3)],
        siteuser=[make_person(2, "Ana", "Vex"), make_person(3, "Bo", "Orm")],
        appointment=[
            make_appointment(location_id, by=location_id) for location_id in (2, 3, 3)
        ],
    )
    assert collect_sorted_rows(
        top_locations(spark, source, places=1), "franchisee_id"
    ) == [(3,)]
    assert collect_sorted_rows(top_designers(spark, source, places=1), "designer") == [
        ("Bo Orm",)
    ]


def test_appointment_appears_from_first_refresh_after_booking(spark, tables):
    source = tables(
        franchisee=[make_location(2), make_location(3)],
        appointment=[
            make_appointment(
                2, "2026-05-20", date_added=datetime(2026, 5, 19, 9, 29, 59)
            ),
            make_appointment(3, "2026-05-20", date_added=datetime(2026, 5, 19, 9, 30)),
        ],
    )
    history = collect_sorted_rows(
        top_locations_history(spark, source), "as_of", "franchisee_id"
    )
    assert [(as_of.day, location_id) for as_of, location_id in history] == [
        (19, 2),
        (20, 2),
        (20, 3),
    ]


def test_same_name_designers_merge_and_use_location_with_highest_per_user_count(
    spark, tables
):
    bookings = [(1, 2)] * 2 + [(2, 2)] * 2 + [(1, 3)] * 3 + [(3, 2), (3, 3), (4, 2)]
    source = tables(
        franchisee=[make_location(2, "Oak"), make_location(3, "Elm")],
        location_code=[{"ord": 1, "city": "Elm", "code": "E1"}],
        siteuser=[
            make_person(1, "Ana", "Vex"),
            make_person(2, "Ana", "Vex"),
            make_person(3, None, "Orm"),
            make_person(4, "Bo", "Orm", active="n"),
        ],
        appointment=[
            make_appointment(location_id, by=user_id)
            for user_id, location_id in bookings
        ],
    )
    assert collect_sorted_rows(top_designers(spark, source)) == [
        ("Ana Vex", 7, 1, "Elm", "E1"),
        ("Orm", 2, 2, "Elm", "E1"),
    ]


def test_location_codes_use_first_matching_rule(spark, tables, caplog):
    expected = {
        "Ondrava Cabinets Elmwood": ("WOOD", "exact"),
        "ONDRAVA CABINETS\tNorth Elm ": ("NELM", "exact"),
        "South Elmwood": ("WOOD", "direction"),
        "Ondrava Cabinets ELMWOOD Heights": ("ELM", "substring"),
        "Ondrava Cabinets": ("OND", "fallback"),
        "Ondrava Cabinets Ås-y": ("SY", "fallback"),
        "4471": ("?", "fallback"),
        "": ("", "empty"),
        None: ("", "empty"),
    }
    cities = [("Elm", "ELM"), ("Elmwood", "WOOD"), ("North Elm", "NELM")]
    source = tables(
        franchisee=[make_location(*pair) for pair in enumerate(expected)],
        location_code=[
            {"ord": n, "city": city, "code": code}
            for n, (city, code) in enumerate(cities)
        ],
    )
    assert [
        row[1:] for row in collect_sorted_rows(location_code_lookup(spark, source))
    ] == [*expected.values()]
    assert caplog.text.count("No listed city") == 3 and "'4471'" in caplog.text


def test_all_fallback_location_names_are_persisted(spark, tables, output):
    names = [(location_id, f"Town {location_id}") for location_id in range(1200)]
    location_code_lookup(
        spark, tables(franchisee=[make_location(*pair) for pair in names]), output
    )
    report_df = VersionedTable.open(spark, f"{output}/fallback_names").read()
    assert collect_sorted_rows(report_df, "franchisee_id", "display_name") == names


def test_window_without_valid_lead_times_logs_rejection_reasons(spark, tables, caplog):
    def make_install(install_date, lead_days, under_10_weeks=None):
        return {
            "install_date": install_date,
            "days_deposit_to_install": lead_days,
            "under_10_weeks": under_10_weeks,
        }

    valid_values = [("1", "N"), (" 2\t", "y"), ("+4", " Y"), ("09", None)]
    source = tables(
        lead_time_feed=[
            make_install(date(2026, 5, 1), *values) for values in valid_values
        ]
        + [
            make_install(date(2026, 4, 1), days)
            for days in ("", "4.0", "n/a", "-1", "-2", "-3")
        ]
    )
    assert collect_sorted_rows(sold_to_install_summary(spark, source)) == [
        ("r30_current", 4, 3.0, 25.0),
        ("r30_prior", 0, None, None),
    ]
    assert (
        "r30_prior" in caplog.text
        and "1 blank, 2 non-integer and 3 negative" in caplog.text
    )


def test_refacing_counts_unparseable_rows_but_excludes_trailer_rows(spark, tables):
    feed_rows = [("1", "10.5"), ("1", "10.5"), (None, "1,234"), (" total\t", "999")]
    source = tables(
        refacing_feed=[
            {
                "export_id": 1,
                "job_id": job_id,
                "sold_at": "2026-05-21 23:00:00",
                "revenue": revenue,
            }
            for job_id, revenue in feed_rows
        ]
    )
    assert ("r7_current", 21.0, 3) in collect_sorted_rows(
        refacing_summary(spark, source)
    )


def test_claim_rate_requires_ten_items_in_both_windows(spark, tables):
    def get_insufficient_flags(prior_items):
        orders = [
            {"order_type": "Job", "order_date": day, "line_items_count": items}
            for day, items in (("5/1", "50"), ("4/1", prior_items))
        ]
        return set(
            collect_sorted_rows(
                claim_rate_windows(spark, tables(mfg_sheet=orders)), "insufficient"
            )
        )

    assert (get_insufficient_flags("9.9"), get_insufficient_flags("1e1")) == (
        {(True,)},
        {(False,)},
    )


def test_shipping_windows_end_on_latest_past_ship_date(spark, tables):
    charges = [
        {"charge_type": "Peak FUEL adj.", "amount": 5.0},
        {"charge_type": None, "amount": 3.0},
        {"charge_type": "Liftgate", "amount": math.nan},
        None,
    ]
    source = tables(
        shipment=[
            make_shipment("2026-05-07", surcharges=charges, is_pallet=True),
            make_shipment("2026-04-23", surcharges=None, weight=0.0, total=-8.0),
            make_shipment("2026-05-22"),
            make_shipment("5/20/2026"),
        ]
    )
    columns = ("end_date", "shipments", "cost_per_lb", "pallet_pct", "surcharge_pct")
    assert collect_sorted_rows(shipping_summary(spark, source), *columns) == [
        (date(2026, 4, 23), 1, None, 0.0, None),
        (date(2026, 5, 7), 2, 1.2, 50.0, 25.0),
    ]


def make_factory_order(
    raw_order_date: str, item_count: int, job_id: int | None = None
) -> dict:
    fields = {
        "order_type": "Job",
        "order_date": raw_order_date,
        "line_items_count": str(item_count),
    }
    return {"job_id": job_id, **fields}


def test_date_without_year_counts_once_in_multi_year_period(spark, tables):
    source = tables(
        mfg_sheet=[make_factory_order("3/1", 1), make_factory_order("3/1/2025", 10)]
    )
    calendar = Calendar.on(AS_OF, Period(date(2025, 1, 1), date(2026, 12, 31)))
    windows_df = claims_by_window(Tables(spark, source), calendar)
    assert ("ytd", 11) in collect_sorted_rows(windows_df, "window_name", "total_items")


def test_orders_without_matching_job_count_only_in_network_total(spark, tables):
    orders = [
        make_factory_order("5/1", 10**n, job_id)
        for n, job_id in enumerate([1, 2, 99, None])
    ]
    source = tables(job=[make_job(1, at=2), make_job(2, at=3)], mfg_sheet=orders)
    windows_df = claims_by_window(
        Tables(spark, source), Calendar.on(AS_OF), NETWORK_AND_LOCATIONS
    )
    ytd_df = windows_df.filter("window_name = 'ytd'")
    assert collect_sorted_rows(ytd_df, "franchisee_id", "total_items") == [
        (None, 1111),
        (2, 1),
        (3, 10),
    ]


def test_period_bounds_are_inclusive(spark, tables):
    payment_dates = [
        "2025-02-09 23:59:59",
        "2025-02-10",
        "2025-02-12 23:59:59",
        "2025-02-13",
    ]
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(job_id, total=10**job_id) for job_id in range(4)],
        customer_payment=[make_payment(*pair) for pair in enumerate(payment_dates)],
    )
    kpis_df = kpis_for_period(
        spark, source, Period(date(2025, 2, 10), date(2025, 2, 12))
    )
    values = dict(collect_sorted_rows(kpis_df, "kpi", "kpi_value"))
    assert (values["system_sales"], values["appointments"], values["claim_pct"]) == (
        110,
        0,
        None,
    )


def test_lead_time_export_can_replace_input_feed(spark, tables, tmp_path):
    installs = [
        (1, "2026-05-10"),
        (1, "2026-05-20"),
        (2, "2026-05-11"),
        (3, "2026-02-01"),
    ]
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(job_id) for job_id in (1, 2, 3)],
        customer_payment=[make_payment(job_id, "2026-03-02") for job_id in (1, 2, 3)],
        lead_time_feed=[
            {"job_id": job_id, "install_date": date.fromisoformat(day)}
            for job_id, day in installs
        ],
    )
    export_df = lead_time_export(spark, source, str(tmp_path))
    assert collect_sorted_rows(export_df, "job_id", "days_deposit_to_install") == [
        (1, 69),
        (2, 70),
        (3, -29),
    ]
    assert ("r30_current", 2, 69.5, 50.0) in collect_sorted_rows(
        sold_to_install_summary(spark, tmp_path)
    )


def test_next_tier_gap_uses_latest_target(spark, tables):
    target = {
        "franchisee_id": 2,
        "metric": "system_sales",
        "period_start": date(2026, 1, 1),
        "period_end": date(2026, 6, 30),
        "min85": 1500.0,
        "max115": 9000.0,
        "lower_is_better": False,
        "cumulative": True,
    }
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(1, total=1410)],
        customer_payment=[make_payment(1, "2026-03-02")],
        kpi_target=[
            target | {"id": n, "target_value": x} for n, x in [(1, 1600.0), (2, 2210.0)]
        ],
    )
    assert collect_sorted_rows(bonus_tier_gaps(spark, source)) == [
        (2, "system_sales", "behind", "ontrack", 800.0, 40, 10.0, 20.0)
    ]


def test_rows_differing_only_by_id_are_duplicates(spark, tables):
    payment_dates = ["2026-03-02", "2026-03-02", "2026-03-02", "2026-03-03"]
    source = tables(customer_payment=[make_payment(None, day) for day in payment_dates])
    assert ("customer_payment", 4, 2, 3, 50.0) in collect_sorted_rows(
        double_entry_audit(spark, source)
    )
