"""Resolve parent-child remake chains of claims and reorders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.graphs import trace_to_roots
from tallyboard.sources.tables import Source, Tables


def remake_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Trace every factory order to its root order, at any depth.

    An order with multiple rows uses the minimum parent order number. Chains with a missing parent
    or a cycle are marked 'broken' or 'loop' and have no root, depth or family size.
    """
    edges = (
        Tables.of(spark, source)["mfg_sheet"]
        .filter("order_no IS NOT NULL")
        .groupBy(F.expr("order_no AS node"))
        .agg(F.expr("min(parent_order_no) AS parent"))
    )
    return trace_to_roots(edges).selectExpr(
        "node AS order_no",
        "state AS chain_state",
        "root AS root_order_no",
        "int(depth) AS remake_depth",
        "tree_size AS family_size",
    )
