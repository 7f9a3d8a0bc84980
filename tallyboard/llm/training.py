"""Shared training utilities: bounded sampling and a gradient optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_BYTES = 16 << 20

_SAMPLE_KEY_RANGE = 1 << 53

# Bounds the expected input of the task that truncates a sample, as a multiple of the byte budget.
_BYTE_OVERSAMPLING_FACTOR = 4


def sample_by_hash(
    df: DataFrame, max_rows: int, fraction: Column | float | None = None
) -> DataFrame:
    """Sample a `fraction` of the rows (about `max_rows` by default), adding a `draw` in [0, 1).

    `draw` is a sample key derived from a hash of the row, so it is stable across repartitioning and
    task retries.
    """
    if fraction is None:
        fraction = max_rows / max(df.count(), 1)
    sample_key = (
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_KEY_RANGE))
        / _SAMPLE_KEY_RANGE
        / fraction
    )
    return df.withColumn("draw", sample_key).filter("draw < 1")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows, ordered by the added `draw` column."""
    return _limit_sample(sample_by_hash(df, max_rows), max_rows)


def text_sample(candidates: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Limit the output of `sample_by_hash` to `max_rows` rows and about `max_bytes` of `text`.

    The text that crosses the byte limit is kept in full. Very large texts are ordered last so that
    a few of them cannot use up the budget ahead of the others.
    """
    sample = _limit_sample(
        downsample_long_texts(candidates, max_rows, max_bytes), max_rows
    )
    text_bytes = F.octet_length("text")
    window = Window.orderBy(text_bytes > max_bytes // 16, "draw")
    preceding_bytes = (
        F.sum(text_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - text_bytes
    )
    return (
        sample.withColumn("spent", preceding_bytes)
        .filter(F.col("spent") < max_bytes)
        .drop("spent")
    )


def downsample_long_texts(
    candidates: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Keep each long `text` with probability inversely proportional to its size, before shuffling.

    A row limit alone does not bound the data size: a corpus of books would send gigabytes to one task.
    """
    row_byte_budget = _BYTE_OVERSAMPLING_FACTOR * max_bytes / max_rows
    return candidates.filter(F.col("draw") * F.octet_length("text") <= row_byte_budget)


def _limit_sample(candidates: DataFrame, max_rows: int) -> DataFrame:
    return candidates.distinct().orderBy("draw").limit(max_rows)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: list[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]
        self._steps = 0

    def descend(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, exp_avg, exp_avg_sq, grad in zip(
            self._weights, self._means, self._squares, gradients
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
