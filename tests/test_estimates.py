"""Test that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyboard.plans.appointments.outlook import approx_rolling_customers
from tallyboard.plans.installs.lead_time import approx_lead_time_percentiles
from tallyboard.plans.shipping.costs import approx_cost_per_lb_percentiles
from tests.support import run_reference_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_within_one_percent_of_rank(
    values: list, quantiles: tuple, count: int, estimates: list
):
    values = sorted(values)
    assert count == len(values)
    assert estimates == sorted(estimates)
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        assert values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (quantile + 0.01) * count + 1
        assert bisect_right(values, estimate) >= (quantile - 0.01) * count - 1


def test_lead_time_percentiles(spark, source):
    groups = defaultdict(list)
    for row in run_reference_sql(source, "usable_lead_times"):
        if row["franchisee_id"] is not None:
            groups[row["franchisee_id"]].append(row["lead_days"])
            groups[None].append(row["lead_days"])
    result = approx_lead_time_percentiles(spark, source).collect()
    assert len(result) == len(groups)
    for location_id, install_count, *estimates in result:
        assert_within_one_percent_of_rank(
            groups[location_id], (0.5, 0.9, 0.99), install_count, estimates
        )


def test_cost_per_pound_percentiles(spark, source):
    groups = defaultdict(list)
    for row in run_reference_sql(source, "shipment_lines"):
        if row["ship_day"] and row["cost"] > 0 and row["pounds"] > 0:
            month = row["ship_day"].replace(day=1)
            groups[month, row["on_pallet"]].append(row["cost"] / row["pounds"])
    result = approx_cost_per_lb_percentiles(spark, source).collect()
    assert len(result) == len(groups)
    for month, on_pallet, line_count, *estimates in result:
        assert_within_one_percent_of_rank(
            groups[month, on_pallet], (0.05, 0.5, 0.95), line_count, estimates
        )


def test_rolling_customers_and_designers(spark, source):
    rows_by_day = defaultdict(list)
    for row in run_reference_sql(source, "design_appointments"):
        rows_by_day[row["start_day"]].append(row)
    result = approx_rolling_customers(spark, source).collect()
    assert len(result) == 506
    for as_of, appointment_count, *estimates in result:
        window_rows = [
            row
            for days_back in range(31)
            for row in rows_by_day[as_of - timedelta(days_back)]
        ]
        assert appointment_count == len(window_rows)
        for column, estimate in zip(
            ("customer_id", "siteuser_id"), estimates, strict=True
        ):
            exact_count = len({row[column] for row in window_rows} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05)
