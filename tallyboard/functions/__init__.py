"""Column expressions for cleaning, scoring and display, using only Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Predicate pushdown copies an ordinary column's expression into each filter, but does not copy
    a generator. Use the result as a top-level expression in `select` or `withColumn`.
    """
    return F.explode(F.array(expr))
