"""Data quality checks that run before results are published."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXAMPLES = 5
_PREVIEW_LINES = 20


class InvalidResult(ValueError):
    """Raised when a result fails validation, before anything is written."""


def require_empty(invalid_df: DataFrame, error_message: str) -> None:
    """Raise `InvalidResult` with sample rows if the DataFrame is not empty."""
    if examples := invalid_df.take(_MAX_ERROR_EXAMPLES):
        raise InvalidResult(
            f"{error_message}, such as {[row.asDict() for row in examples]}"
        )


def require_non_null_and_unique(rows: DataFrame, key_cols: Sequence[str]) -> None:
    """Validate that `rows` has no nulls in any column and no duplicate keys."""
    has_null = " OR ".join(f"{name} IS NULL" for name in rows.columns)
    key_stats = rows.groupBy(*key_cols).agg(
        F.expr("count(*) AS copies"), F.expr(f"bool_or({has_null}) AS missing_value")
    )
    require_empty(
        key_stats.filter("copies > 1 OR missing_value"),
        "Missing values or repeated keys",
    )


def require_exact_keys(rows: DataFrame, expected: DataFrame) -> None:
    """Validate that `rows` contains each key in `expected` exactly once and no other keys."""
    key_cols = expected.columns
    signed_keys = rows.selectExpr(*key_cols, "1 AS surplus").union(
        expected.selectExpr(*key_cols, "-1")
    )
    count_diffs = signed_keys.groupBy(*key_cols).agg(F.sum("surplus").alias("surplus"))
    require_empty(count_diffs.filter("surplus <> 0"), "Missing or surplus rows")


def log_report(
    log: logging.Logger, rows: DataFrame, stored_in: str, message: str
) -> None:
    """Log a non-empty report's table name, row count and first rows as warnings.

    `message` is a per-row format string that references the report's columns as `%(name)s`.
    """
    if preview := rows.take(_PREVIEW_LINES):
        count = len(preview) if len(preview) < _PREVIEW_LINES else rows.count()
        log.warning(
            "The table %s lists %d to look into, beginning with:", stored_in, count
        )
    for row in preview:
        log.warning(message, row.asDict())
