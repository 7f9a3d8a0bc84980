"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyboard.llm import vectors
from tallyboard.llm.neighbours import (
    BinaryCoder,
    HashIndex,
    SubstringTables,
    build_index,
)
from tallyboard.llm.top_k import top_inner_products
from tests.llm.corpus import make_embeddings_df
from tests.support import collect_sorted_rows

INVALID_EMBEDDINGS = [
    (None, [1.0]),
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan]),
    (930, [-math.inf]),
]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(vectors, "SHARD_VALUES", 600)


def brute_force_top_k(
    rows: list[tuple], query_stride: int, k: int, cost_fn
) -> list[tuple]:
    """Return (query, rank, id, cost) for each query's top k rows, zero-padding short vectors."""
    dim = max(len(vector) for _, vector in rows)
    rows = [(id, [*vector, *[0.0] * (dim - len(vector))]) for id, vector in rows]
    results = []
    for query_id, query_vector in sorted(
        {id: vector for id, vector in rows if id % query_stride == 0}.items()
    ):
        top_k = sorted(
            (cost_fn(query_vector, vector), id) for id, vector in rows if id != query_id
        )[:k]
        results += [
            (query_id, rank, id, cost) for rank, (cost, id) in enumerate(top_k, 1)
        ]
    return results


def top_k_by_inner_product(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    def negative_inner_product(a, b):
        return -sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    return [
        (*match, -cost)
        for *match, cost in brute_force_top_k(
            rows, query_stride, k, negative_inner_product
        )
    ]


@pytest.mark.parametrize("bin_bits", [10, 5])
def test_top_inner_products_match_brute_force_with_ties(spark, small_tiles, bin_bits):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(200, 6)).tolist()))
    rows += [(id, rows[10][1]) for id in range(200, 300)]
    rows += [rows[20], rows[21], (-10, [0.0] * 6), (310, []), (320, [-0.001, 2.0])]
    embeddings_df = make_embeddings_df(spark, rows + INVALID_EMBEDDINGS)
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 10 = 0"), embeddings_df, 5, bin_bits=bin_bits
    )
    assert collect_sorted_rows(result_df) == top_k_by_inner_product(rows, 10, 5)


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_rows(spark):
    large_value = 2.0**22 + 1 / 256
    rows = [
        (0, [large_value, 1 / 256]),
        (1, [large_value, 0.0]),
        (2, [large_value, 1 / 256]),
        (3, [-large_value, 3.0]),
    ]
    df = make_embeddings_df(spark, rows)
    assert collect_sorted_rows(
        top_inner_products(df, df, 5, bin_bits=16)
    ) == top_k_by_inner_product(rows, 1, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_EMBEDDINGS]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert top_inner_products(embeddings_df, embeddings_df, 5).isEmpty()
    assert build_index(embeddings_df, 10).search(embeddings_df, 10).isEmpty()


@pytest.mark.parametrize("radius", [0, 3, 7, 8, 21, 64])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((400, 64)) < rng.random((400, 1)) ** 3
    codes = np.packbits(bit_flips ^ (rng.random(64) < 0.5)).view(np.int64)
    hamming_distances = np.bitwise_count((codes[:50, None] ^ codes).view(np.uint64))
    matches = SubstringTables(codes).within(codes[:50], radius)
    assert np.array_equal(matches, np.nonzero(hamming_distances <= radius))


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(1000, 64)) * np.linspace(0.2, 2, 64)
    learned = BinaryCoder.fit(sample).projection
    random = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert learned.T @ learned == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(sample @ learned).sum() > 1.03 * np.abs(sample @ random).sum()


@pytest.mark.parametrize("spread, widest", [(0.2, 20), (20, 36)])
def test_recall_is_high_with_and_without_clusters(spark, spread, widest):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(30, 80))[rng.integers(30, size=900)]
    rows = list(enumerate((points + spread * rng.normal(size=points.shape)).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    index = build_index(embeddings_df, 10, sample_rows=500)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    matches = collect_sorted_rows(
        index.search(queries_df, 10), "query_id", "vec_id", "score"
    )
    ground_truth = {
        (query_id, id)
        for query_id, _, id, _ in brute_force_top_k(rows, 20, 10, math.dist)
    }
    recall = len(ground_truth & {row[:2] for row in matches}) / len(ground_truth)
    assert recall >= 0.9 and index.radius <= widest
    assert index.recall(queries_df, 10) == pytest.approx(recall)
    assert all(
        score == pytest.approx(math.dist(rows[a][1], rows[b][1]))
        for a, b, score in matches
    )


def test_search_expands_radius_to_return_all_rows_when_fewer_than_k(spark, small_tiles):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0]),
        (2, [0.0, 2.0]),
        (3, [0.0, -2.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [rows[2]]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *INVALID_EMBEDDINGS, (6, [0.0, 0.0]), (8, [])]
    )
    index = build_index(embeddings_df, 10)
    result_df = HashIndex(index.rows, index.coder, 12).search(
        embeddings_df.filter("vec_id % 2 = 0"), 10
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, 2, 10, math.dist)
