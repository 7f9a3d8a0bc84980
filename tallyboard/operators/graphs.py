"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each iteration is staged in the shared checkpoint directory, which truncates the query plan and
limits recomputation after an executor failure to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import join_dimension
from tallyboard.operators.reuse import stage_to_parquet


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Follow the `parent` chain of each `node` (one row per node) to determine its `state`.

    The state is 'rooted' if the chain ends at a node without a parent, 'broken' if it references a
    missing node, and 'loop' if it enters a cycle. Only rooted nodes have a `root`, a `depth` below
    it and the `tree_size` of that root.

    Chains pass only through parent nodes, which are usually few. Only those are resolved
    iteratively, and every node is then joined once to its parent's result.
    """
    edges = stage_to_parquet(edges)
    parents = (
        edges.filter("parent IS NOT NULL")
        .groupBy(F.expr("parent AS node"))
        .agg(F.expr("count(*) AS children"))
        .join(edges.selectExpr("*", "true AS known"), "node", "left")
    )
    resolved_parents = _resolve_ancestors(
        parents.selectExpr(
            "node",
            "children",
            "coalesce(parent, node) AS ancestor",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "if(known, if(parent IS NULL, 'rooted', 'open'), 'broken') AS state",
        )
    )
    tree_sizes = resolved_parents.groupBy("ancestor").agg(
        F.expr("1 + sum(children) AS tree_size")
    )
    parent_lookup = stage_to_parquet(
        join_dimension(resolved_parents, tree_sizes, "ancestor").withColumnRenamed(
            "node", "step"
        )
    )
    keyed_nodes = edges.withColumn("step", F.coalesce("parent", "node"))
    return (
        join_dimension(keyed_nodes, parent_lookup, "step", "left")
        .fillna({"state": "rooted", "tree_size": 1})
        .selectExpr(
            "node",
            "if(state = 'open', 'loop', state) AS state",
            "if(state = 'rooted', coalesce(ancestor, node), NULL) AS root",
            "if(state = 'rooted', if(parent IS NULL, 0, depth + 1), NULL) AS depth",
            "if(state = 'rooted', tree_size, NULL) AS tree_size",
        )
    )


def _resolve_ancestors(pointers: DataFrame) -> DataFrame:
    """Resolve each 'open' node's `ancestor` to its terminal node and propagate that `state`.

    Uses pointer jumping: each iteration replaces a pointer with its ancestor's pointer, doubling
    the distance covered. While any acyclic chain is unresolved, an iteration resolves at least one
    node, so once progress stops all remaining open nodes lead into cycles.
    """
    current = stage_to_parquet(pointers)
    resolved_dfs = []
    open_count = None
    while True:
        pointers = reduce(DataFrame.unionByName, resolved_dfs, current)
        open_nodes = current.filter("state = 'open'")
        previous_open_count = open_count
        open_count = open_nodes.count()
        if open_count in (0, previous_open_count):
            return pointers
        resolved_dfs.append(current.filter("state <> 'open'"))
        current = stage_to_parquet(_jump_pointers(open_nodes, pointers))


def _jump_pointers(open_nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    ancestor_pointers = pointers.selectExpr(
        "node AS ancestor", "ancestor AS further", "depth AS added", "state AS reached"
    )
    return join_dimension(open_nodes, ancestor_pointers, "ancestor").selectExpr(
        "node",
        "children",
        "further AS ancestor",
        "depth + added AS depth",
        "reached AS state",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in edges (`a`, `b`) with its `component`, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node, which
    serves as the component id.
    """
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    oriented_edges = stage_to_parquet(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = stage_to_parquet(
            _small_star(stage_to_parquet(_large_star(oriented_edges)))
        )
    members = oriented_edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    )
    return members.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = join_dimension(edges, min_neighbors, "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_dimension(edges, min_neighbors, "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
