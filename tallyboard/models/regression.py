"""Regression on a small set of features, plus a per-location offset.

Features have bounded cardinality, so one scan aggregates any amount of training data into counts
and label sums per location and feature combination. Spark ML iterates over these weighted
aggregates, which gives the same fit as the raw rows without caching or rereading them.

Locations vary widely, and some have little history. Each offset is therefore shrunk toward 0 as if
the location had `prior_rows` extra rows matching the pooled model. Unseen locations get no offset.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.reuse import checkpoint_dataframe, stage_to_parquet

# Maps feature names to SQL expressions. Null values are treated as 0.
Features = Mapping[str, str]

# Summation order across partitions is nondeterministic. Rounding fitted parameters to this many
# decimals hides the floating-point noise, so predictions are reproducible.
_DECIMALS = 6

_RIDGE_PENALTY = 1e-4

# Pseudocount that smooths each group's positive rate toward 0.5, which keeps the log-odds finite
# when all of its labels are the same.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LocationOffsetModel:
    """A linear `formula` over the named `features`, with additive per-location `offsets`."""

    features: Features
    formula: str
    offsets: DataFrame

    def scored(self, df: DataFrame) -> DataFrame:
        """Add `score`: the predicted label, or its log-odds for a binary label."""
        joined = join_dimension(
            _with_features(df, self.features), self.offsets, "franchisee_id", "left"
        )
        return joined.selectExpr("*", f"{self.formula} + coalesce(shift, 0) AS score")


def fit_logistic(
    train_df: DataFrame, features: Features, prior_rows: float
) -> LocationOffsetModel:
    """Fit a logistic regression on the boolean `label`."""
    aggregates = _aggregate_training_rows(train_df, features)
    formula = _fit_pooled_model(
        aggregates,
        features,
        "binomial",
        f"(total + {_SMOOTHING / 2}) / (n + {_SMOOTHING})",
    )
    expected_rate = F.sum(
        F.col("n") * log_odds_to_probability(F.expr(formula))
    ) / F.sum("n")
    location_stats = (
        aggregates.groupBy("franchisee_id")
        .agg(*sum_columns("n", "total"), expected_rate.alias("expected"))
        .selectExpr(
            "*", f"(total + {prior_rows} * expected) / (n + {prior_rows}) AS observed"
        )
    )
    offset_sql = "ln(observed / (1 - observed)) - ln(expected / (1 - expected))"
    return LocationOffsetModel(
        features, formula, _stage_location_offsets(location_stats, offset_sql)
    )


def fit_linear(
    train_df: DataFrame, features: Features, prior_rows: float
) -> LocationOffsetModel:
    """Fit a least-squares regression on the numeric `label`."""
    aggregates = _aggregate_training_rows(train_df, features)
    formula = _fit_pooled_model(aggregates, features, "gaussian", "total / n")
    location_stats = aggregates.groupBy("franchisee_id").agg(
        *sum_columns("n"), F.expr(f"sum(total - n * {formula}) AS missed")
    )
    return LocationOffsetModel(
        features,
        formula,
        _stage_location_offsets(location_stats, f"missed / (n + {prior_rows})"),
    )


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability strictly between 0 and 1."""
    return 1 / (1 + F.exp(-F.least(F.greatest(log_odds, F.lit(-20.0)), F.lit(20.0))))


def _with_features(df: DataFrame, features: Features) -> DataFrame:
    feature_exprs = [
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in features.items()
    ]
    return df.selectExpr("*", *feature_exprs)


def _aggregate_training_rows(train_df: DataFrame, features: Features) -> DataFrame:
    """Compute the row count `n` and label sum `total` per location and feature combination."""
    grouped = _with_features(train_df, features).groupBy("franchisee_id", *features)
    return checkpoint_dataframe(
        grouped.agg(F.expr("count(*) AS n"), F.expr("sum(double(label)) AS total"))
    )


def _fit_pooled_model(
    aggregates: DataFrame, features: Features, family: str, mean_label_sql: str
) -> str:
    """Fit one GLM across all locations and return its linear predictor as SQL (0 if no data)."""
    if aggregates.isEmpty():
        return "0D"
    train_df = (
        aggregates.groupBy(*features)
        .agg(*sum_columns("n", "total"))
        .withColumns(
            {
                "features": array_to_vector(F.array(*features)),
                "label": F.expr(mean_label_sql),
            }
        )
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="n", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(train_df)
    terms = zip([model.intercept, *model.coefficients], ["1", *features])
    return (
        "("
        + " + ".join(f"{weight:.{_DECIMALS}f}D * {name}" for weight, name in terms)
        + ")"
    )


def _stage_location_offsets(location_stats: DataFrame, offset_sql: str) -> DataFrame:
    return stage_to_parquet(
        location_stats.selectExpr(
            "franchisee_id", f"round({offset_sql}, {_DECIMALS}) AS shift"
        )
    )
