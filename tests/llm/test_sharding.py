"""Test that shards are balanced and complete, and co-locate linked nodes where quotas allow."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tallyboard.llm.sharding import (
    assign_balanced_shards,
    compute_move_quotas,
    shard_documents,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


def check_and_get_shard_sizes(assignments: list) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return [sum(row["size"] for row in rows) for rows in rows_by_shard.values()]


def test_duplicates_share_a_shard_unless_group_is_oversized(spark):
    rng = Random(1)
    texts = [prose(rng, rng.randint(5, 60)) for _ in range(1800)]
    texts += texts[:40] + texts[:10] * 3 + [prose(rng, 30)] * 1000
    assignments = shard_documents(
        make_documents_df(spark, list(enumerate(texts))), 8
    ).collect()
    sizes = check_and_get_shard_sizes(assignments)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert (
        len(assignments) == len(texts)
        and len(sizes) == 8
        and max(sizes) < 1.02 * min(sizes)
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]


def test_all_edge_case_rows_are_assigned_a_slot(spark):
    assignments = shard_documents(
        make_documents_df(spark, make_edge_case_rows()), 4
    ).collect()
    contents = [(id, (text or "").encode()) for id, text in make_edge_case_rows()]
    expected = Counter(
        (id, len(content) + 1, crc32(content)) for id, content in contents
    )
    assert Counter(row[:3] for row in assignments) == expected
    sizes = check_and_get_shard_sizes(assignments)
    assert max(sizes) <= sum(sizes) / 4 + max(row["size"] for row in assignments)


def test_label_propagation_cuts_fewer_edges_than_random_assignment(spark):
    ids = Random(2).sample(range(10_000), 600)
    clique_edges = [
        pair
        for start in range(0, 600, 6)
        for pair in combinations(ids[start : start + 6], 2)
    ]
    nodes_df = spark.createDataFrame(
        [(id, 1) for id in ids], "node long, size long"
    ).coalesce(2)
    edges_df = spark.createDataFrame(clique_edges, "a long, b long").selectExpr(
        "*", "1D AS weight"
    )

    def count_cut_edges(iterations: int) -> int:
        assignments = assign_balanced_shards(
            nodes_df, edges_df.coalesce(2), 4, iterations
        ).collect()
        assert check_and_get_shard_sizes(assignments) == [150] * 4
        shard_by_node = {row.node: row.shard for row in assignments}
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in clique_edges)

    assert count_cut_edges(4) < 0.4 * count_cut_edges(0)


def test_unmatched_moves_share_spare_capacity_proportionally():
    requested_moves = np.array([[0, 10, 0], [4, 0, 9], [0, 18, 0]])
    quotas = compute_move_quotas(requested_moves, room=np.array([100, 8, -1]))
    assert quotas == pytest.approx(
        np.array([[0, 4 + 3.2, 0], [4, 0, 9], [0, 9 + 4.8, 0]])
    )


def test_empty_input_produces_no_shards(spark):
    assert shard_documents(make_documents_df(spark, []), 16).isEmpty()
