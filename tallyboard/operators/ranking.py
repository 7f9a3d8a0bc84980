"""Top-N ranking with ties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_RANK = 3


def top_with_ties(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str],
    max_rank: int = DEFAULT_MAX_RANK,
) -> DataFrame:
    """Return each group's rows ranked up to `max_rank`, including ties, with the rank as `standing`.

    Spark pushes the `rank` limit into each task before the shuffle, which avoids shuffling an
    entire group to one partition.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col)))
    return df.withColumn("standing", rank).filter(f"standing <= {max_rank:d}")


def build_top_list(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    max_rank: int = DEFAULT_MAX_RANK,
    lines: int | None = None,
) -> DataFrame:
    """Number the `top_with_ties` rows as `list_position`, optionally capped at `lines` per group."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), *tiebreak_cols)
    top_df = top_with_ties(df, score_col, group_cols, max_rank).drop("standing")
    numbered = top_df.withColumn("list_position", F.row_number().over(window))
    return numbered if lines is None else numbered.filter(f"list_position <= {lines:d}")
