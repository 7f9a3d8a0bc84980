"""Compute exact medians without collecting all of a group's rows in one task.

For an even row count, the median is the mean of the two middle values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.reuse import stage_to_parquet

# Each narrowing pass splits the candidate values into this many equal-frequency buckets. The
# quantile sketch is ten times finer, so a one-bucket margin on either side covers its error.
_QUANTILE_BUCKETS = 500
_SKETCH_ACCURACY = 10 * _QUANTILE_BUCKETS


def histogram_median(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the median of `value_col`, weighted by `count_col`.

    It buffers one entry per distinct value, which suits whole days but not continuous amounts.
    """
    return F.expr(f"percentile({value_col}, 0.5D, {count_col})")


def exact_median(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    max_distinct: int = 200_000,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute the exact `median` of a double column per group, regardless of its cardinality.

    Clamping values to bounds that contain the median doesn't change it. Quantile sketches narrow
    the bounds by a factor of about 100 per pass, until at most `max_distinct` values remain
    between them, and only those are counted individually. Each pass reads `df`, so stage it first.
    Passing the largest group's row count as `largest_group` saves a pass.
    """
    values = df.select(
        F.struct(*group_cols).alias("grp"), F.col(value_col).alias("value")
    ).dropna()
    if largest_group is None:
        largest_group = (
            values.groupBy("grp").count().agg(F.max("count")).first()[0] or 0
        )
    if largest_group > max_distinct:
        values = _clamp_to_median_bounds(values, max_distinct)
    histogram = values.groupBy("grp", "value").count()
    medians = histogram.groupBy("grp").agg(
        histogram_median("value", "count").alias("median")
    )
    return medians.select("grp.*", "median")


def _clamp_to_median_bounds(values: DataFrame, max_distinct: int) -> DataFrame:
    """Clamp values to narrow bounds around their group's median."""
    values_with_bounds = values.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high"
    )
    while True:
        bounds = stage_to_parquet(_narrow_median_bounds(values_with_bounds))
        values_with_bounds = values.join(bounds.drop("still_inside"), "grp")
        if bounds.filter(F.col("still_inside") > max_distinct).isEmpty():
            return values_with_bounds.selectExpr(
                "grp", "least(greatest(value, low), high) AS value"
            )


def _narrow_median_bounds(values_with_bounds: DataFrame) -> DataFrame:
    """Tighten `low` and `high` per group, with an upper bound on the rows strictly between them."""
    in_bounds = "value > low AND value < high"
    quantiles = ", ".join(
        f"{bucket / _QUANTILE_BUCKETS}D" for bucket in range(_QUANTILE_BUCKETS + 1)
    )
    sketches = values_with_bounds.groupBy("grp", "low", "high").agg(
        F.expr(f"count_if({in_bounds}) AS inside"),
        F.expr("count(*) / 2 - count_if(value <= low) AS middle"),
        F.expr(
            f"percentile_approx(if({in_bounds}, value, NULL), array({quantiles}), {_SKETCH_ACCURACY})"
        ).alias("cuts"),
    )

    def build_bound_sql(rank: str, rounding_fn: str, margin: int) -> str:
        position = f"{rounding_fn}(try_divide({rank}, inside) * {_QUANTILE_BUCKETS}) + {margin}"
        return f"get(cuts, try_cast({position} AS INT))"

    return sketches.selectExpr(
        "grp",
        f"coalesce({build_bound_sql('middle - 1', 'floor', -1)}, low) AS low",
        f"coalesce({build_bound_sql('middle + 1', 'ceil', 1)}, high) AS high",
        f"inside * 6 div {_QUANTILE_BUCKETS} AS still_inside",
    )
