"""Model tests: holdout accuracy, target leakage and behavior with little training data."""

import logging
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyboard.models.forecast import period_end_sales_forecast
from tallyboard.models.freight import freight_cost_model, freight_overcharge_review
from tallyboard.models.peers import location_peer_groups
from tallyboard.models.risks import (
    appointment_cancellation_risk,
    expected_appointment_outlook,
    late_install_risk,
    compute_risk_metrics,
)
from tallyboard.sources.tables import Tables
from tests.support import (
    make_appointment,
    make_job,
    make_location,
    make_payment,
    query,
    collect_sorted_rows,
    make_shipment,
    run_reference_sql,
)

MODELS = [
    appointment_cancellation_risk,
    late_install_risk,
    freight_cost_model,
    period_end_sales_forecast,
    location_peer_groups,
]
BACKTEST_DATE = date(2025, 9, 30)


@pytest.fixture(autouse=True)
def quality_reports(caplog):
    caplog.set_level(logging.INFO, "tallyboard")


def compute_roc_auc(labels: pd.Series, predictions: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (predictions.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def replace_cells_where(
    spark, source, table: str, condition: str, **replacements: str
) -> Tables:
    """Return the source tables with columns of `table` overwritten in rows matching `condition`."""
    tables = Tables(spark, source)
    updates = {
        name: F.expr(f"if({condition}, {value_sql}, {name})")
        for name, value_sql in replacements.items()
    }
    return tables.replacing(**{table: tables[table].withColumns(updates)})


def test_cancellation_risk_meets_auc_and_calibration_without_leakage(
    spark, sample, caplog
):
    result_df = appointment_cancellation_risk(spark, sample)
    scored = result_df.toPandas()
    holdout = query(
        sample,
        """SELECT id, cancelled = 'y' FROM appointment WHERE appointment_type_id IN (4, 30)
        AND active = 'y' AND cancelled IN ('y', 'n') AND date_and_time_starts >= '2026-03-01'""",
    )
    assert collect_sorted_rows(result_df, "appointment_id", "was_cancelled") == sorted(
        zip(*holdout.to_pydict().values())
    )
    auc = compute_roc_auc(scored.was_cancelled, scored.cancel_probability)
    assert auc > 0.66
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.was_cancelled.mean(), abs=0.02
    )
    metrics = compute_risk_metrics(result_df, "was_cancelled", "cancel_probability")
    assert metrics.auc == pytest.approx(auc, abs=0.001) and "auc" in caplog.text

    holdout_filter = "date_and_time_starts >= '2026-03-01' AND cancelled = 'n'"
    relabeled_tables = replace_cells_where(
        spark, sample, "appointment", holdout_filter, cancelled="'y'"
    )
    columns = ("appointment_id", "cancel_probability")
    rerun_df = appointment_cancellation_risk(spark, relabeled_tables)
    assert collect_sorted_rows(rerun_df, *columns) == collect_sorted_rows(
        result_df, *columns
    )


def test_late_install_risk_meets_auc_without_leakage(spark, sample, caplog):
    result_df = late_install_risk(spark, sample)
    scored = result_df.toPandas()
    known_job_ids = set(query(sample, "SELECT id FROM job")["id"].to_pylist())
    installs = pd.DataFrame(run_reference_sql(sample, "usable_lead_times")).dropna(
        subset="install_date"
    )
    first_lead_days = (
        installs.sort_values(["install_date", "lead_days"])
        .groupby("job_id")
        .lead_days.first()
    )
    expected = [
        (job_id, days >= 70)
        for job_id, days in first_lead_days.items()
        if job_id in known_job_ids
    ]
    assert set(collect_sorted_rows(result_df, "job_id", "was_late")) < set(expected)
    assert len(scored) > 1000 and scored.job_id.is_unique
    assert compute_roc_auc(scored.was_late, scored.late_probability) > 0.8
    assert "auc" in caplog.text

    holdout_filter = (
        "install_date >= '2026-03-01' AND days_deposit_to_install RLIKE '^[0-9]+$'"
    )
    relabeled_tables = replace_cells_where(
        spark, sample, "lead_time_feed", holdout_filter, days_deposit_to_install="'99'"
    )
    columns = ("job_id", "late_probability")
    assert collect_sorted_rows(
        late_install_risk(spark, relabeled_tables), *columns
    ) == collect_sorted_rows(result_df, *columns)


def test_freight_model_beats_median_baseline_without_leakage(spark, sample, caplog):
    result_df = freight_cost_model(spark, sample)
    scored = result_df.toPandas()
    shipments = pd.DataFrame(run_reference_sql(sample, "shipment_lines")).query(
        "cost > 0 and pounds > 0"
    )
    train_mask = shipments.invoice_date < date(2026, 3, 1)
    assert len(scored) == (~train_mask).sum()
    baseline_mae = (scored.total - shipments.total[train_mask].median()).abs().mean()
    assert (scored.total - scored.expected_total).abs().mean() < 0.4 * baseline_mae
    assert "mean_absolute_error" in caplog.text

    relabeled_tables = replace_cells_where(
        spark, sample, "shipment", "invoice_date >= '2026-03-01'", total="total * 2"
    )
    columns = ("tracking_no", "expected_total")
    assert collect_sorted_rows(
        freight_cost_model(spark, relabeled_tables), *columns
    ) == collect_sorted_rows(result_df, *columns)


def test_forecast_beats_straight_line_baseline_without_leakage(spark, sample, caplog):
    result_df = period_end_sales_forecast(spark, sample)
    assert result_df.count() == 2 * len(
        run_reference_sql(sample, "reportable_locations")
    )
    backtest_df = result_df.where(F.col("as_of") == BACKTEST_DATE)
    sales = pd.DataFrame(run_reference_sql(sample, "sales"))

    def sum_sales_through(end_date):
        period_sales = sales[sales.sale_date.between(date(2025, 7, 1), end_date)]
        return period_sales.groupby("franchisee_id").amount.sum()

    sales_to_date = sum_sales_through(BACKTEST_DATE)
    final_sales = sum_sales_through(date(2025, 12, 31))
    errors = np.zeros(2)
    for location_id, _, ytd_total, forecast_total in backtest_df.collect():
        assert ytd_total == sales_to_date.get(location_id, 0)
        errors += abs(
            np.array([forecast_total, 2 * float(ytd_total)])
            - float(final_sales.get(location_id, 0))
        )
    assert errors[0] < errors[1]
    assert "straight_line_error" in caplog.text

    future_filter = "date_added >= '2025-10-01'"
    historical_tables = replace_cells_where(
        spark, sample, "customer_payment", future_filter, active="'n'"
    )
    rerun_df = period_end_sales_forecast(spark, historical_tables)
    assert collect_sorted_rows(
        rerun_df.where(F.col("as_of") == BACKTEST_DATE)
    ) == collect_sorted_rows(backtest_df)


def test_peer_groups_are_compact_and_deterministic(spark, sample):
    result_df = location_peer_groups(spark, sample)
    peers = result_df.toPandas().set_index("franchisee_id").sort_index()
    sales = pd.DataFrame(run_reference_sql(sample, "sales")).astype({"amount": float})
    sales["prompt"] = pd.to_datetime(sales.sale_date) <= pd.to_datetime(sales.sold_day)
    expected = sales.groupby("franchisee_id").agg(
        jobs=("amount", "size"),
        mean_order=("amount", "mean"),
        prompt_share=("prompt", "mean"),
    )
    pd.testing.assert_frame_equal(peers.drop(columns="peer_group"), expected)
    features = expected.assign(jobs=np.log(expected.jobs))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(peers.peer_group).transform("mean")
    assert set(peers.peer_group) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() < 0.65 * (features**2).sum().sum()
    assert collect_sorted_rows(
        location_peer_groups(spark, sample)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize("model", MODELS)
def test_dirty_rows_get_finite_predictions(spark, awkward, model):
    predictions = [row[-1] for row in model(spark, awkward).collect()]
    assert predictions and all(map(math.isfinite, predictions))


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_predictions(spark, empty, model):
    assert model(spark, empty).isEmpty()


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize(
    "days", [["2026-04-01"], ["2025-08-01", "2026-02-01", "2026-04-01"]]
)
def test_predicts_with_little_or_no_training_data(spark, tables, model, days):
    install_dates = [date.fromisoformat(day) for day in days]
    source = tables(
        franchisee=[make_location(location_id) for location_id in (2, 3, 4)],
        job=[make_job(job_id, at=2 + job_id % 2) for job_id in range(len(days))],
        customer_payment=[make_payment(*pair) for pair in enumerate(days)],
        appointment=[make_appointment(2, day) for day in days],
        shipment=[make_shipment(invoiced=day) for day in days],
        lead_time_feed=[
            {"job_id": job_id, "install_date": day, "days_deposit_to_install": "80"}
            for job_id, day in enumerate(install_dates)
        ],
    )
    predictions = [row[-1] for row in model(spark, source).collect()]
    assert predictions and all(map(math.isfinite, predictions))


def test_expected_outlook_discounts_uncancelled_bookings_by_risk(spark, sample):
    week_appointments = query(
        sample,
        """SELECT id AS appointment_id, franchisee_id FROM appointment
        WHERE date_and_time_starts::DATE BETWEEN '2026-05-21' AND '2026-05-27'""",
    )
    risks = (
        appointment_cancellation_risk(spark, sample)
        .toPandas()
        .merge(week_appointments.to_pandas())
    )
    outlook = collect_sorted_rows(expected_appointment_outlook(spark, sample))
    location_ids = sorted(
        row["franchisee_id"]
        for row in run_reference_sql(sample, "reportable_locations")
    )
    assert [row[0] for row in outlook] == location_ids
    for location_id, *actual in outlook:
        bookings = risks[risks.franchisee_id == location_id]
        attendance_probs = 1 - bookings.cancel_probability[~bookings.was_cancelled]
        expected = [
            len(bookings),
            bookings.cancel_probability.sum(),
            len(attendance_probs),
            attendance_probs.sum(),
        ]
        assert actual == pytest.approx(expected)


def test_overcharges_are_deduplicated_and_summed_per_invoice(spark, tables):
    history = [
        make_shipment(invoiced="2026-01-07", total=20.0, weight=w)
        for w in (5.0, 10.0, 20.0)
    ]
    duplicate = make_shipment(tracking_no=None, total=50.0, surcharges=[None])
    new_rows = [
        duplicate,
        duplicate,
        duplicate | {"is_pallet": False},
        make_shipment(total=29.0),
    ]
    new_rows += [
        make_shipment(total=math.inf),
        make_shipment(tracking_no="B", invoice_no=2, total=31.0),
    ]
    review_df = freight_overcharge_review(spark, tables(shipment=history + new_rows))
    columns = ("invoice_no", "loaded_rows", "total", "excess", "invoice_excess")
    expected = [(1, 1, 50, 30, 60), (1, 2, 50, 30, 60), (2, 1, 31, 11, 11)]
    assert np.array(collect_sorted_rows(review_df, *columns)) == pytest.approx(
        np.array(expected), abs=0.01
    )
    assert freight_overcharge_review(spark, tables()).isEmpty()
