"""Risk models for appointment cancellations and late installs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import sum_columns
from tallyboard.models.regression import (
    LocationOffsetModel,
    fit_logistic,
    log_odds_to_probability,
)
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.operators.windows import NEXT7, Calendar, within
from tallyboard.plans.installs.lead_time import TEN_WEEKS_IN_DAYS, parse_lead_time_feed
from tallyboard.plans.standard import (
    NEW_ORDER_TYPE,
    get_design_bookings,
    reportable_locations,
)
from tallyboard.reporting import AS_OF, MODEL_CUTOFF
from tallyboard.sources.tables import Source, Tables

log = logging.getLogger(__name__)

_CANCELLATION_FEATURES = {
    "self_generated": "appointment_type_id = 30",
    "weeks_ahead": "least(greatest(datediff(date_and_time_starts, date_added), 0), 90) / 7",
    "booking_time_unknown": "date_added IS NULL",
    "evening": "hour(date_and_time_starts) >= 17",
    "weekend": "weekday(date_and_time_starts) >= 5",
}

# The sale date is deliberately excluded. Among jobs installed by the cutoff, recent sales always
# have short lead times, and the model would learn this selection bias as a trend.
_LATE_INSTALL_FEATURES = {
    "new_order": f"job_type_id = {NEW_ORDER_TYPE}",
    "type_unknown": "job_type_id IS NULL",
    "priced": "order_total > 0",
    "log_size": "if(order_total > 0, round(ln(least(order_total, 25000) / 2000), 1), 0)",
}

# Number of equal-width probability bins used to evaluate predictions.
_EVALUATION_BINS = 2000


def compute_risk_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> Row:
    """Return `rows`, area under the ROC curve (`auc`), and the `predicted` and `observed` rates.

    Predictions are binned first, so only a fixed-size histogram is sorted.
    """
    bins = (
        predictions.groupBy(
            F.expr(f"floor({probability_col} * {_EVALUATION_BINS}) AS step")
        )
        .agg(
            F.count_if(label_col),
            F.expr(f"count_if(NOT {label_col})"),
            F.sum(probability_col),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = prob_sum = 0
    for _, bin_positives, bin_negatives, bin_prob_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        prob_sum = prob_sum + bin_prob_sum
    row_count = positives + negatives
    return Row(
        rows=row_count,
        auc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        predicted=prob_sum / row_count if row_count else None,
        observed=positives / row_count if row_count else None,
    )


def _score_and_evaluate(
    model: LocationOffsetModel, holdout_df: DataFrame, model_name: str
) -> DataFrame:
    """Return `id`, `label` and predicted `risk` for the holdout set, and log evaluation metrics."""
    risks = model.scored(holdout_df).select(
        "id", "label", log_odds_to_probability(F.col("score")).alias("risk")
    )
    log.info("%s risk: %s", model_name, compute_risk_metrics(risks, "label", "risk"))
    return risks


def appointment_cancellation_risk(
    spark: SparkSession, source: Source, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return the cancellation probability and outcome of each design appointment from `cutoff` on.

    The model is trained on earlier appointments, using their type, time, location and booking lead
    time.
    """
    model, holdout_df = _fit_cancellation_model(Tables.of(spark, source), cutoff)
    risks = _score_and_evaluate(model, holdout_df, "Cancellation")
    return risks.toDF("appointment_id", "was_cancelled", "cancel_probability")


def expected_appointment_outlook(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Forecast each location's design appointments for the next seven days, net of cancellations.

    `booked` and `predicted_cancellations` cover all the week's bookings. `appointments` and
    `expected_appointments` cover only uncancelled ones. That week is excluded from training.
    """
    tables = Tables.of(spark, source)
    model, holdout_df = _fit_cancellation_model(tables, min(cutoff, as_of))
    upcoming_bookings = holdout_df.filter(
        within(Calendar.on(as_of).reach([NEXT7]), F.to_date("date_and_time_starts"))
    )
    # Use decimals because, unlike doubles, their sum doesn't depend on row order.
    risk = log_odds_to_probability(F.col("score")).cast("decimal(18, 17)")
    counts = model.scored(upcoming_bookings).select(
        "franchisee_id",
        F.expr("1L AS booked"),
        risk.alias("predicted_cancellations"),
        F.expr("bigint(NOT label) AS appointments"),
        F.when(~F.col("label"), 1 - risk).alias("expected_appointments"),
    )
    totals = counts.groupBy("franchisee_id").agg(*sum_columns(*counts.columns[1:]))
    outlook = reportable_locations(tables).join(totals, "franchisee_id", "left")
    prediction_cols = ("predicted_cancellations", "expected_appointments")
    outlook = outlook.withColumns(
        {name: F.col(name).cast("double") for name in prediction_cols}
    )
    return outlook.select(*counts.columns).fillna(0)


def _fit_cancellation_model(
    tables: Tables, cutoff: date
) -> tuple[LocationOffsetModel, DataFrame]:
    """Train on bookings that start before `cutoff`; return the model and labeled holdout set."""
    bookings = (
        get_design_bookings(tables)
        .filter("cancelled IN ('y', 'n')")
        .selectExpr("*", "cancelled = 'y' AS label")
    )
    before_cutoff = F.col("date_and_time_starts") < cutoff
    model = fit_logistic(
        bookings.filter(before_cutoff), _CANCELLATION_FEATURES, prior_rows=40
    )
    return model, bookings.filter(~before_cutoff)


def late_install_risk(
    spark: SparkSession, source: Source, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return the late-install probability and outcome of each job installed from `cutoff` on.

    Late means ten weeks or more. The model is trained on earlier installs, using only features
    known at the time of sale: location, job type and size. Only a job's first install counts.
    """
    tables = Tables.of(spark, source)
    installs = stage_to_parquet(
        parse_lead_time_feed(tables)
        .dropna(subset=["job_id", "day", "days"])
        .groupBy(F.expr("job_id AS id"))
        .agg(F.expr("min(struct(day, days)) AS install"))
        .join(tables["job"], "id")
        .selectExpr(
            "id",
            "franchisee_id",
            "job_type_id",
            "order_total",
            "install.day",
            f"install.days >= {TEN_WEEKS_IN_DAYS} AS label",
        )
    )
    before_cutoff = F.col("day") < cutoff
    model = fit_logistic(
        installs.filter(before_cutoff), _LATE_INSTALL_FEATURES, prior_rows=4
    )
    risks = _score_and_evaluate(model, installs.filter(~before_cutoff), "Late install")
    return risks.toDF("job_id", "was_late", "late_probability")
