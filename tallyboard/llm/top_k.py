"""Exact top-k inner product search using distributed histogram selection.

Each pass scores all rows against all queries, but tasks emit only histogram counts. A query's
merged histogram identifies the bin containing its k-th score, and the next pass subdivides that bin
until it covers a single value. A final pass keeps the scores at or above that threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.vectors import (
    Side,
    Tiling,
    filter_finite_vectors,
    top_k_indices,
    with_row_id,
    deduplicate_queries,
    rank_top_k,
)
from tallyboard.operators.reuse import stage_to_parquet

_HISTOGRAM_SCHEMA = pa.schema(
    [("id", pa.int64()), ("floor", pa.int64()), ("scores", pa.int64())]
)
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_EXACT_DOUBLE_BITS = 53


def top_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    scale: int = 256,
    bin_bits: int = 10,
) -> DataFrame:
    """Return the `k` rows with the highest inner product per query, or all if there are fewer.

    Both inputs have `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x).
    The result has `query_id`, `rank`, `vec_id` and `score`, with ties broken by the smaller vec_id.
    Each histogram has 2 ** `bin_bits` bins. Scores are exact as long as they and the components fit
    in 64 bits.

    A query never matches its own ID. Rows with a null ID, a null vector, or a null or non-finite
    component are excluded. Shorter vectors are zero-padded. Duplicate embedding rows match once per
    occurrence, while queries are deduplicated. Other columns are ignored.
    """
    quantized = F.transform("vector", lambda component: F.floor(component * scale))
    corpus = stage_to_parquet(
        with_row_id(filter_finite_vectors(embeddings).withColumn("vector", quantized))
    )
    unique_queries = stage_to_parquet(
        deduplicate_queries(filter_finite_vectors(queries)).withColumn(
            "vector", quantized
        )
    )
    tiling = Tiling.of(unique_queries, corpus)
    score_bits = _score_bits(unique_queries, corpus)
    exact_type = np.float64 if score_bits <= _EXACT_DOUBLE_BITS else np.int64

    # Invariant: each query's k-th score is in [floor, floor + 2 ** remaining_bits).
    query_bounds = unique_queries.withColumn(
        "floor", F.lit(-(1 << score_bits - 1)).cast("long")
    )
    for remaining_bits in range(score_bits, 0, -bin_bits):
        shift = max(remaining_bits - bin_bits, 0)
        compute_histograms = partial(
            _compute_tile_histograms, exact_type, k, shift, 1 << remaining_bits - shift
        )
        lower_bounds = _find_kth_score_bin(
            tiling.apply(query_bounds, corpus, compute_histograms, _HISTOGRAM_SCHEMA), k
        )
        query_bounds = stage_to_parquet(unique_queries.join(lower_bounds, "id"))
    candidates = tiling.apply(
        query_bounds,
        corpus,
        partial(_select_tile_candidates, exact_type, k),
        _RESULT_SCHEMA,
    )
    return rank_top_k(candidates, F.desc("score"), k)


def _score_bits(queries: DataFrame, corpus: DataFrame) -> int:
    """Return the signed bit width that fits every score, using the Cauchy-Schwarz bound."""
    max_norm_expr = "coalesce(max(sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))), 0D)"
    bound = math.prod(
        df.selectExpr(max_norm_expr).first()[0] for df in (queries, corpus)
    )
    return min(math.ceil(bound * 1.001 + 1).bit_length() + 1, 64)


def _find_kth_score_bin(bins: DataFrame, k: int) -> DataFrame:
    """Return the lower bound (`floor`) of the bin containing each query's k-th score.

    A query with fewer than `k` scores uses the bin of its lowest score.
    """
    histograms = bins.groupBy("id", "floor").agg(F.sum("scores").alias("scores"))
    running_count = F.sum("scores").over(
        Window.partitionBy("id").orderBy(F.desc("floor"))
    )
    top_bins = histograms.withColumn("above", running_count - F.col("scores")).filter(
        F.col("above") < k
    )
    return top_bins.groupBy("id").agg(F.min("floor").alias("floor"))


def _iter_candidate_scores(
    exact_type: type, block: Side, shard: Side
) -> Iterator[tuple]:
    """Score a tile in query batches, yielding the pairs at or above each query's lower bound."""
    corpus_matrix = shard.vectors.T.astype(exact_type)
    for query_batch in block.strips(shard):
        scores = (query_batch.vectors.astype(exact_type) @ corpus_matrix).astype(
            np.int64
        )
        lower_bounds = query_batch.table["floor"].to_numpy()
        is_candidate = (scores >= lower_bounds[:, None]) & (
            query_batch.ids[:, None] != shard.ids
        )
        yield query_batch.ids, lower_bounds, *np.nonzero(is_candidate), scores[
            is_candidate
        ]


def _compute_tile_histograms(
    exact_type: type, k: int, shift: int, bins: int, block: Side, shard: Side
) -> Iterator[list[np.ndarray]]:
    """Count a tile's scores per query and bin, clamping scores above the range to the top bin.

    Bins below the tile's local k-th score cannot contain the global one, so they are not emitted.
    """
    for query_ids, lower_bounds, query_idx, _, scores in _iter_candidate_scores(
        exact_type, block, shard
    ):
        base_bins = lower_bounds >> shift
        bin_idx = (
            np.minimum(scores >> shift, (base_bins + (bins - 1))[query_idx])
            - base_bins[query_idx]
        )
        counts = np.bincount(
            query_idx * bins + bin_idx, minlength=len(query_ids) * bins
        ).reshape(-1, bins)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
        yield [
            query_ids[query_idx],
            (base_bins[query_idx] + bin_idx) << shift,
            counts[query_idx, bin_idx],
        ]


def _select_tile_candidates(
    exact_type: type, k: int, block: Side, shard: Side
) -> Iterator[list[np.ndarray]]:
    """Yield scores at or above the k-th. Even with ties, a tile needs at most `k` per query."""
    for query_ids, _, query_idx, row_idx, scores in _iter_candidate_scores(
        exact_type, block, shard
    ):
        top_idx = top_k_indices(query_idx, row_idx, ~scores, k)
        yield [
            query_ids[query_idx[top_idx]],
            shard.ids[row_idx[top_idx]],
            scores[top_idx],
        ]
