"""Skew-aware joins with size-based broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds at least 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 200

_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_STREAM_SALT_BUCKETS = 16


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that has one row per `key`; `how` is inner or any left join.

    The dimension is broadcast if it is within the session's broadcast threshold. Otherwise only
    its hot-key rows are broadcast, so the skewed facts avoid a shuffle and the rest shuffle
    evenly. The result is the same either way.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    if facts.isStreaming:
        return _salted_join(facts, dimension, key, how)
    hot_keys = [] if fits_broadcast(facts) else find_hot_keys(facts, key)
    if not hot_keys:
        return facts.join(dimension, key, how)
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    skewed_facts = facts.filter(F.isnull(key) | is_hot)
    remaining_facts = facts.filter(F.isnotnull(key) & ~is_hot)
    return skewed_facts.join(
        F.broadcast(dimension.filter(is_hot)), key, how
    ).unionByName(remaining_facts.join(dimension, key, how))


def prefilter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, key: str, by_range: bool = True
) -> DataFrame:
    """Filter a large table to a superset of the rows whose `key` occurs in a batch.

    The batch's key range is pushed down to the scan for file skipping. A small batch's keys are
    also applied as a broadcast semi join, so a later join doesn't shuffle the whole table. The
    batch must be materialized with `cached` or `stage_to_parquet`, because Spark's size estimates
    ignore filters.

    Computing the range takes a pass over the batch. Disable `by_range` for keys such as hashes,
    whose range prunes nothing.
    """
    if fits_broadcast(target_df):
        return target_df
    batch_keys = batch_df.select(key)
    if by_range:
        target_df = target_df.filter(
            F.col(key).between(*batch_keys.agg(F.min(key), F.max(key)).first())
        )
    return (
        target_df.join(F.broadcast(batch_keys), key, "left_semi")
        if fits_broadcast(batch_keys)
        else target_df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def find_hot_keys(facts: DataFrame, key: str) -> list:
    """Return the skewed key values, possibly including null, that would overload a task.

    Frequencies are estimated from a sample of the key column. A misclassified key only affects the
    join strategy in `join_dimension`, not the result.
    """
    sampled_keys = facts.select(key).sample(_SKEW_SAMPLE_FRACTION, seed=0)
    counts = sampled_keys.rollup(key).agg(
        F.grouping(key).alias("is_total"), F.count("*").alias("rows")
    )
    top_counts = counts.orderBy(F.desc("is_total"), F.desc("rows")).take(
        MAX_HOT_KEYS + 1
    )
    if not top_counts:
        return []
    threshold = max(top_counts[0].rows / MAX_HOT_KEYS, _MIN_SAMPLED_ROWS)
    return [row[key] for row in top_counts[1:] if row.rows >= threshold]


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Salt every join key to spread it across tasks, since a stream can't be sampled for hot keys.

    The salt is random per row, so exact duplicates are spread too, and seeded for task retries.
    """
    salted_facts = facts.withColumn(
        "salt", (F.rand(seed=0) * _STREAM_SALT_BUCKETS).cast("int")
    )
    replicated_dimension = dimension.withColumn(
        "salt", F.expr(f"explode(sequence(0, {_STREAM_SALT_BUCKETS - 1}))")
    )
    return salted_facts.join(replicated_dimension, [key, "salt"], how).drop("salt")
