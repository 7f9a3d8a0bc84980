"""Forecast each location's half-year sales, as an alternative to the straight-line pace.

The pace extrapolates period-to-date sales, which are mostly noise for a small location. This model
estimates the rest of the period as the network's recent daily rate times the location's expected
share. That share blends short, medium and long lookback windows, with weights fitted on backtests
whose outcomes are already known.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY, sum_columns
from tallyboard.functions.scoring import straight_line_pace
from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.reuse import checkpoint_dataframe, stage_to_parquet
from tallyboard.operators.windows import Calendar, within
from tallyboard.plans.standard import reportable_locations, build_sales_facts
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

log = logging.getLogger(__name__)

# Lookback windows, in days, for a location's sales share and for the network's daily rate.
_SHARE_DAYS = (28, 91, 364)
_RATE_DAYS = 91

# Backtests are spaced a week apart; the horizon of the latest one ends on the as-of date.
_BACKTEST_PERIODS = 12


def period_end_sales_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    trial_day: date = date(2025, 9, 30),
) -> DataFrame:
    """Forecast half-year sales per location on `as_of`, and on `trial_day` in an earlier period.

    Each forecast uses only sales up to its own date. If the trial's half-year has ended, its error
    is logged alongside the error of the straight-line pace.
    """
    tables = Tables.of(spark, source)
    sales = (
        build_sales_facts(tables)
        .groupBy("franchisee_id", "day")
        .agg(*sum_columns("sales_total"))
    )
    locations = reportable_locations(tables).select("franchisee_id")
    daily = stage_to_parquet(locations.join(sales, "franchisee_id", "left"))
    actions = {day: partial(forecast, daily, day) for day in (trial_day, as_of)}
    forecasts = dict(zip(actions, run_concurrently(spark, *actions.values())))
    if Period.half_year(trial_day).end <= as_of:
        errors = forecast_errors(
            forecasts[trial_day], daily, Period.half_year(trial_day)
        )
        log.info("Sales forecast of %s: %s", trial_day, errors.first())
    return reduce(DataFrame.union, forecasts.values())


def forecast(daily: DataFrame, as_of: date) -> DataFrame:
    """Compute `ytd_total` and `forecast_total` per location from its `sales_total` per `day`."""
    period = Period.half_year(as_of)
    days_left = (period.end - as_of).days
    weights = _fit_share_weights(daily, as_of, max(days_left, min(_SHARE_DAYS)))
    share_sql = " + ".join(
        f"{weight}D * share_{days}" for days, weight in weights.items()
    )
    windows = {"ytd": ((period.start - as_of).days, 0)}
    return checkpoint_dataframe(
        _compute_location_shares(daily, Calendar.on(as_of), windows).selectExpr(
            "franchisee_id",
            "as_of",
            "total_ytd AS ytd_total",
            f"""round(total_ytd + greatest({share_sql}, 0) * greatest(network_{_RATE_DAYS}, 0)
                * {days_left} / {_RATE_DAYS}, 2) AS forecast_total""",
        )
    )


def _compute_location_shares(
    daily: DataFrame, calendar: Calendar, extra_windows: dict[str, tuple[int, int]]
) -> DataFrame:
    """Compute each window's `total_`, `network_` and `share_` per location and as-of date."""
    windows = {
        **{str(days): (1 - days, 0) for days in (*_SHARE_DAYS, _RATE_DAYS)},
        **extra_windows,
    }
    totals = [
        F.expr(
            f"""CAST(sum(if(datediff(day, as_of) BETWEEN {start} AND {end}, sales_total, 0))
                AS {MONEY}) AS total_{name}"""
        )
        for name, (start, end) in windows.items()
    ]
    network_totals = [
        f"double(sum(total_{n}) OVER (PARTITION BY as_of)) AS network_{n}"
        for n in windows
    ]
    shares = [
        f"if(network_{n} > 0, total_{n} / network_{n}, 0) AS share_{n}" for n in windows
    ]
    return (
        daily.withColumn("as_of", F.explode(calendar.day_array()))
        .groupBy("franchisee_id", "as_of")
        .agg(*totals)
        .selectExpr("*", *network_totals)
        .selectExpr("*", *shares)
    )


def _fit_share_weights(daily: DataFrame, as_of: date, horizon: int) -> dict[int, float]:
    """Fit a weight per lookback window for predicting the share over the next `horizon` days."""
    last_backtest_date = as_of - timedelta(horizon)
    backtest_calendar = Calendar.every(
        last_backtest_date - timedelta(weeks=_BACKTEST_PERIODS - 1),
        last_backtest_date,
        step=7,
    )
    long_term_share_col = f"share_{max(_SHARE_DAYS)}"
    train_df = checkpoint_dataframe(
        _compute_location_shares(daily, backtest_calendar, {"next": (1, horizon)})
        .filter(f"{long_term_share_col} > 0 AND network_next > 0")
        .select(
            array_to_vector(F.array(*[f"share_{days}" for days in _SHARE_DAYS])).alias(
                "features"
            ),
            F.expr("share_next AS label"),
            # Variance grows with the share, so one location would dominate an unweighted fit.
            F.expr(f"1 / ({long_term_share_col} + 0.001) AS weight"),
        )
    )
    coefficients = [0.0] * len(_SHARE_DAYS)
    if train_df.selectExpr("max(label) > min(label)").first()[0]:
        regression = LinearRegression(
            weightCol="weight", regParam=1e-6, solver="normal"
        )
        coefficients = list(regression.fit(train_df).coefficients)
    return dict(zip(_SHARE_DAYS, _normalize_weights(coefficients)))


def _normalize_weights(weights: Sequence[float]) -> list[float]:
    """Clip weights at 0 and normalize them to sum to 1, so location shares still sum to 1."""
    clipped = [weight if weight > 0 else 0.0 for weight in weights]
    return [
        round(weight / sum(clipped), 6) if any(clipped) else 1 / len(clipped)
        for weight in clipped
    ]


def forecast_errors(
    forecasts: DataFrame, daily: DataFrame, period: Period
) -> DataFrame:
    """Return one row with period sales and each method's absolute error summed over locations."""
    actuals = (
        daily.filter(within(period))
        .groupBy("franchisee_id")
        .agg(*sum_columns("sales_total"))
    )
    pace = straight_line_pace(
        "ytd_total", "as_of", F.lit(period.start), F.lit(period.end)
    )
    return (
        forecasts.join(actuals, "franchisee_id", "left")
        .withColumns(
            {"pace": pace, "actual": F.expr("double(coalesce(sales_total, 0))")}
        )
        .selectExpr(
            "sum(actual) AS period_total",
            "sum(abs(forecast_total - actual)) AS forecast_error",
            "sum(abs(pace - actual)) AS straight_line_error",
        )
    )
