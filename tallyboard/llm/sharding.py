"""Sharding by balanced label propagation (based on Ugander and Backstrom, 2013).

Nodes start in random shards. Each round uses a join to look up the shards of every connected node's
neighbours. Nodes with a positive gain then move, highest gain first, up to the quota for each shard
pair. Finally, the most weakly attached nodes of overfull shards are moved to underfull ones.

Only totals per shard pair are collected to the driver. Queue offsets and slots are running totals
over salted buckets, so no task holds an entire shard.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.joins import join_dimension
from tallyboard.operators.reuse import stage_to_parquet

ROUNDS = 6

# Stop propagation early once the quotas allow at most this fraction of the requested move volume.
_MIN_MOVE_FRACTION = 0.01


def shard_documents(
    documents: DataFrame, shards: int, max_rounds: int = ROUNDS
) -> DataFrame:
    """Assign documents to shards balanced by bytes, co-locating duplicate texts where they fit.

    Each output row has `doc_id`, `size` (UTF-8 bytes plus 1), `text_crc32`, `shard` and `slot`.
    Null text is treated as empty. Rows with null or duplicate doc_ids are assigned normally, and
    groups too large for one shard are split. Other columns are ignored.
    """
    content = documents.selectExpr(
        "doc_id", "binary(coalesce(string(text), '')) AS text"
    )
    nodes = stage_to_parquet(
        content.selectExpr(
            "monotonically_increasing_id() AS node",
            "bigint(doc_id) AS doc_id",
            "length(text) + 1L AS size",
            "crc32(text) AS text_crc32",
            "unhex(md5(text)) AS digest",
        )
    )
    if nodes.selectExpr("count(DISTINCT doc_id) = count(*)").first()[0]:
        # Unlike generated row ids, doc_ids make the assignment independent of input partitioning.
        nodes = nodes.withColumn("node", F.col("doc_id"))
    edges = _build_duplicate_edges(nodes.selectExpr("node", "hex(digest) AS digest"))
    return assign_balanced_shards(nodes.drop("digest"), edges, shards, max_rounds).drop(
        "node"
    )


def assign_balanced_shards(
    nodes: DataFrame, edges: DataFrame, shards: int, max_rounds: int = ROUNDS
) -> DataFrame:
    """Assign a `shard` and a contiguous `slot` to nodes that have a unique `node` id and a `size`.

    `edges` has endpoints `a` and `b` and a positive `weight`; the weighted edge cut is kept low.
    No shard exceeds the mean size by more than one node, which is typically a small one.
    """
    num_nodes, total_size = nodes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    # Nodes per bucket and buckets per shard both grow only as the square root of the node count.
    capacity = total_size / shards
    num_salts = math.isqrt(num_nodes // shards) // 4 + 1
    directed_edges = stage_to_parquet(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    )
    initial_shard = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")

    connected_nodes = nodes.join(directed_edges, "node", "left_semi").select(
        "node", "size", initial_shard.alias("shard")
    )
    state = _compute_move_gains(stage_to_parquet(connected_nodes), directed_edges)
    for round_idx in range(max_rounds):
        # Alternate between moving towards smaller and larger ids so that no pair swaps shards.
        direction_filter = "smallest < node" if round_idx % 2 == 0 else "largest > node"
        assignments = _apply_moves(
            state, F.expr(direction_filter), shards, capacity, num_salts
        )
        if assignments is None:
            break
        state = _compute_move_gains(stage_to_parquet(assignments), directed_edges)

    rows = nodes.select("node", "size", F.struct("*").alias("row")).join(
        state.select("node", "shard", "attachment"), "node", "left"
    )
    rows = stage_to_parquet(
        rows.withColumn("shard", F.coalesce("shard", initial_shard))
    )
    rebalanced = stage_to_parquet(
        _rebalance_overflow(rows, shards, capacity, num_salts)
    )
    slots = _with_queue_offsets(rebalanced, ["shard"], F.lit(0), F.lit(1), num_salts)
    return slots.select("row.*", "shard", F.col("ahead").alias("slot"))


def compute_move_quotas(requested: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Return how much of `requested[source, target]` is allowed to move.

    Two shards can always swap equal amounts. The remaining requests share the target's free
    capacity (`room`) proportionally.
    """
    swapped = np.minimum(requested, requested.T)
    remaining = requested - swapped
    return swapped + remaining * np.clip(
        room / np.maximum(remaining.sum(axis=0), 1), 0, 1
    )


def _build_duplicate_edges(nodes: DataFrame) -> DataFrame:
    """Build a star graph of total weight 1 per duplicate group, centred on its smallest node id."""
    groups = nodes.groupBy("digest").agg(
        F.min("node").alias("a"), F.count("*").alias("copies")
    )
    duplicates = join_dimension(
        nodes, stage_to_parquet(groups.filter("copies > 1")), "digest"
    ).filter("node <> a")
    return duplicates.selectExpr("a", "node AS b", "1D / (copies - 1) AS weight")


def _compute_move_gains(assignments: DataFrame, directed_edges: DataFrame) -> DataFrame:
    """Add each node's in-shard edge weight (`attachment`) and the `target` with the highest `gain`.

    `smallest` and `largest` are the minimum and maximum ids of its neighbours in the target shard.
    """
    neighbour_shards = assignments.selectExpr("node AS neighbour", "shard AS target")
    shard_weights = (
        join_dimension(directed_edges, neighbour_shards, "neighbour")
        .groupBy("node", "target")
        .agg(F.sum("weight"), F.min("neighbour"), F.max("neighbour"))
        .toDF("node", "target", "pull", "smallest", "largest")
        .groupBy("node")
        .agg(F.expr("collect_list(struct(pull, target, smallest, largest)) AS pulls"))
    )
    attachment_sql = (
        "aggregate(pulls, 0D, (total, p) -> total + if(p.target = shard, p.pull, 0))"
    )
    scored = assignments.join(shard_weights, "node", "left").selectExpr(
        "node",
        "size",
        "shard",
        f"{attachment_sql} AS attachment",
        "array_max(pulls) AS best",
    )
    gain = F.expr("best.pull - attachment AS gain")
    return stage_to_parquet(scored.select("*", "best.*", gain).drop("best", "pull"))


def _apply_moves(
    state: DataFrame, is_eligible: Column, shards: int, capacity: float, num_salts: int
) -> DataFrame | None:
    """Return the assignments after one round of moves, or None if the quotas allow almost none."""
    requests = state.withColumn("target", F.when(F.col("gain") > 0, F.col("target")))
    flows = requests.groupBy("shard", "target").agg(
        F.sum("size"),
        F.sum(F.when(is_eligible, F.col("size")).otherwise(0)),
        F.min("size"),
    )
    free_capacity = np.full(shards, capacity)
    requested, eligible = np.zeros((2, shards, shards))
    min_sizes = np.full((shards, shards), math.inf)
    for source, target, size, eligible_size, min_size in flows.collect():
        free_capacity[source] -= size
        if target is not None:
            pair = source, target
            requested[pair], eligible[pair], min_sizes[pair] = (
                size,
                eligible_size,
                min_size,
            )
    feasible = compute_move_quotas(requested, free_capacity)
    if feasible[feasible >= min_sizes].sum() <= _MIN_MOVE_FRACTION * requested.sum():
        return None

    quotas = [
        (*pair, float(quota))
        for pair, quota in np.ndenumerate(compute_move_quotas(eligible, free_capacity))
    ]
    quotas = state.sparkSession.createDataFrame(
        quotas, "shard int, target int, quota double"
    )
    candidates = state.filter((F.col("gain") > 0) & is_eligible)
    queue = _with_queue_offsets(
        candidates, ["shard", "target"], -_log_bucket("gain"), F.col("size"), num_salts
    )
    accepted_moves = queue.join(F.broadcast(quotas), ["shard", "target"]).filter(
        "ahead + size <= quota"
    )
    updated = state.join(
        accepted_moves.selectExpr("node", "target AS granted"), "node", "left"
    )
    return updated.selectExpr("node", "size", "coalesce(granted, shard) AS shard")


def _rebalance_overflow(
    nodes: DataFrame, shards: int, capacity: float, num_salts: int
) -> DataFrame:
    """Move overflow to the least-loaded shards, evicting by lowest attachment, then smallest size."""
    retention_priority = F.struct(
        (-F.coalesce(_log_bucket("attachment"), F.lit(-math.inf))).alias("looseness"),
        (-_log_bucket("size")).alias("smallness"),
    )
    queue = _with_queue_offsets(
        nodes, ["shard"], retention_priority, F.col("size"), num_salts
    )
    retained_shard = F.when(F.col("ahead") < capacity, F.col("shard"))
    assignments = stage_to_parquet(
        queue.select("node", "size", "row", retained_shard.alias("shard"))
    )
    shard_sizes = dict(assignments.groupBy("shard").sum("size").collect())
    loads = np.array([shard_sizes.get(shard, 0) for shard in range(shards)], float)
    target_load = np.min(
        (np.sort(loads).cumsum() + shard_sizes.get(None, 0)) / np.arange(1, shards + 1)
    )
    boundaries = F.lit(np.maximum(target_load - loads, 0).cumsum()[:-1].tolist()).cast(
        "array<double>"
    )

    overflow = _with_queue_offsets(
        assignments.filter("shard IS NULL"), [], F.lit(0), F.col("size"), num_salts
    )
    target_shard = F.size(
        F.filter(boundaries, lambda boundary: boundary <= F.expr("ahead + size / 2"))
    )
    reassigned = overflow.withColumn("shard", target_shard).drop("ahead")
    return assignments.filter("shard IS NOT NULL").unionByName(reassigned)


def _with_queue_offsets(
    df: DataFrame,
    partition_cols: list[str],
    priority: Column,
    amount: Column,
    num_salts: int,
) -> DataFrame:
    """Add `ahead`, the exclusive prefix sum of `amount` per `partition_cols` in `priority` order.

    Rows with equal priority are salted into `num_salts` buckets. One window runs within each
    bucket, and another over the bucket totals.
    """
    salt = F.pmod(F.xxhash64(F.lit("band"), "node"), F.lit(num_salts))
    salted = df.withColumns({"priority": priority, "salt": salt, "amount": amount})
    bucket_cols = [*partition_cols, "priority", "salt"]

    def exclusive_prefix_sum(window) -> Column:
        running_total = F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("amount")

    bucket_totals = salted.groupBy(*bucket_cols).agg(F.sum("amount").alias("amount"))
    bucket_offsets = bucket_totals.select(
        *bucket_cols,
        exclusive_prefix_sum(
            Window.partitionBy(*partition_cols).orderBy("priority", "salt")
        ).alias("base"),
    )
    local_offsets = salted.withColumn(
        "ahead", exclusive_prefix_sum(Window.partitionBy(*bucket_cols).orderBy("node"))
    )
    return local_offsets.join(bucket_offsets, bucket_cols).select(
        *df.columns, F.expr("base + ahead AS ahead")
    )


def _log_bucket(column: str) -> Column:
    """Return the log-scale bucket floor(2 * log2(x)), or null for non-positive values."""
    return F.floor(2 * F.log2(column))
