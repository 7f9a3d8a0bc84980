"""Approximate nearest neighbour search using multi-index hashing (Norouzi et al., 2012).

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) maps each vector to a 64-bit
code. Codes are split into eight substrings, and each index shard has one hash table per substring.
Two codes within Hamming distance r must nearly match in some substring, so probing the buckets near
a query's substrings finds every code within r. Candidates are reranked by exact Euclidean distance.

The search radius is calibrated to reach the target recall on a sample of rows. Vectors without
cluster structure result in a large radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tallyboard.llm.training import bounded_sample
from tallyboard.llm.vectors import (
    Side,
    Tiling,
    as_matrix,
    filter_finite_vectors,
    with_row_id,
    deduplicate_queries,
    rank_top_k,
)
from tallyboard.operators.reuse import stage_to_parquet

CODE_BITS = 64

_NUM_SUBSTRINGS = 8
_SUBSTRING_VALUES = np.arange(256, dtype=np.uint8)
_ROTATION_STEPS = 30
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as its sign bits after centring it and applying `projection`."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "BinaryCoder":
        """Compute the principal components and rotate them to minimise quantisation error."""
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        # Signs depend only on direction, so normalise each row to keep outliers from dominating.
        centred = sample - centre
        centred /= np.abs(centred).max(axis=1, keepdims=True) + np.finfo(float).tiny
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ components
        rotation = _orthonormalize(
            np.random.default_rng(0).normal(size=(components.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _orthonormalize(projected.T @ np.sign(projected @ rotation))
        return cls(centre, components @ rotation)

    def code(self, vector_col: str) -> Column:
        @F.arrow_udf("long")
        def encode(vectors: pa.Array) -> pa.Array:
            matrix = _to_padded_matrix(vectors, len(self.centre))[:, : len(self.centre)]
            return pa.array(
                np.packbits((matrix - self.centre) @ self.projection > 0).view("<i8")
            )

        return encode(vector_col)


class SubstringTables:
    """One hash table per code substring, mapping each substring value to its row indices."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes.view(np.uint64)
        self._tables = [
            (
                np.argsort(values, kind="stable"),
                lengths_to_offsets(np.bincount(values, minlength=256)),
            )
            for values in _split_codes(codes)
        ]

    def within(
        self, query_codes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query, row) index pairs within a Hamming distance of `radius`.

        Table t is probed within (radius - t) // 8 bits. A code that exceeds this bound in every
        table must differ by more than `radius` bits in total.
        """
        pair_keys = []
        for table_idx, ((rows, offsets), values) in enumerate(
            zip(self._tables, _split_codes(query_codes))
        ):
            probe_radius = (radius - table_idx) // _NUM_SUBSTRINGS
            flip_masks = _SUBSTRING_VALUES[
                np.bitwise_count(_SUBSTRING_VALUES) <= probe_radius
            ]
            buckets = values[:, None] ^ flip_masks
            bucket_sizes = np.diff(offsets)[buckets]
            row_idx = rows[
                concat_ranges(offsets[buckets].ravel(), bucket_sizes.ravel())
            ]
            query_idx = np.repeat(np.arange(len(query_codes)), bucket_sizes.sum(axis=1))
            in_radius = (
                np.bitwise_count(
                    query_codes.view(np.uint64)[query_idx] ^ self._codes[row_idx]
                )
                <= radius
            )
            pair_keys.append(
                query_idx[in_radius] * len(self._codes) + row_idx[in_radius]
            )
        sorted_keys = np.sort(np.concatenate(pair_keys))
        return np.divmod(
            sorted_keys[find_run_offsets(sorted_keys)[:-1]], len(self._codes)
        )


@dataclass(frozen=True)
class HashIndex:
    """An index of materialised valid `rows` with their codes, and the Hamming search `radius`."""

    rows: DataFrame
    coder: BinaryCoder
    radius: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return `k` approximate nearest neighbours per query, or all rows if there are fewer.

        `queries` has `vec_id` and `embedding`. The result has `query_id`, `rank`, `vec_id` and the
        Euclidean distance as `score`; ties are broken by ascending vec_id. Queries are deduplicated
        and never match their own id. Those with too few results are retried with a larger radius.
        """
        pending = stage_to_parquet(
            _with_hash_codes(
                deduplicate_queries(_filter_valid_vectors(queries)), self.coder
            )
        )
        tiling = Tiling.of(pending, self.rows)
        radius = self.radius
        results = []
        while True:
            matches = tiling.apply(
                pending, self.rows, partial(_probe, radius, k), _RESULT_SCHEMA
            )
            matches = stage_to_parquet(rank_top_k(matches, F.asc("score"), k))
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("id"), "id", "left_anti")
            if radius >= CODE_BITS or pending.isEmpty():
                return reduce(DataFrame.unionByName, results, matches)
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            radius = 2 * radius + _NUM_SUBSTRINGS

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of `search` against exact search, or 1 if there are no neighbours."""
        ground_truth = _brute_force_knn(
            stage_to_parquet(deduplicate_queries(_filter_valid_vectors(queries))),
            self.rows,
            k,
        )
        missed = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(ground_truth.count(), 1)


def build_index(
    embeddings: DataFrame,
    k: int,
    target_recall: float = 0.98,
    sample_rows: int = 4096,
    calibration_rows: int = 256,
) -> HashIndex:
    """Build an index over `vec_id` and `embedding`, calibrated to reach `target_recall` at `k`.

    The rotation is fitted on at most `sample_rows` distinct vectors. The radius is calibrated on at
    most `calibration_rows` rows, using brute-force search against all rows.

    Rows with a null id, a null or zero vector, or a null or non-finite component are excluded.
    Shorter vectors are zero-padded. Duplicate rows are indexed once per occurrence.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    sample = bounded_sample(valid_vectors.select("vector"), sample_rows).toArrow()
    coder = BinaryCoder.fit(_to_padded_matrix(sample["vector"], 1))
    rows = stage_to_parquet(with_row_id(_with_hash_codes(valid_vectors, coder)))

    queries = deduplicate_queries(
        bounded_sample(rows.select("id", "vector"), calibration_rows)
    )
    queries = stage_to_parquet(_with_hash_codes(queries, coder))
    ground_truth = _brute_force_knn(queries, rows, k).join(
        queries, F.expr("query_id = id")
    )
    true_neighbours = F.broadcast(
        ground_truth.selectExpr("vec_id AS id", "code AS asked")
    )
    hamming_distances = rows.join(true_neighbours, "id").select(
        F.expr("bit_count(code ^ asked) AS bits")
    )
    radius = hamming_distances.agg(F.ceil(F.percentile("bits", target_recall))).first()[
        0
    ]
    return HashIndex(rows, coder, CODE_BITS if radius is None else radius)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(embeddings).filter("exists(vector, x -> x <> 0)")


def _with_hash_codes(df: DataFrame, coder: BinaryCoder) -> DataFrame:
    return df.withColumn("code", coder.code("vector"))


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_dimensions: int
) -> np.ndarray:
    return as_matrix(
        vectors, np.diff(from_lists(vectors)[1]).max(initial=min_dimensions)
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _split_codes(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint8).reshape(-1, _NUM_SUBSTRINGS).T


def _probe(radius: int, k: int, block: Side, shard: Side) -> Iterator[list[np.ndarray]]:
    tables = SubstringTables(shard.table["code"].to_numpy())
    for query_batch in block.strips(shard):
        query_idx, row_idx = tables.within(query_batch.table["code"].to_numpy(), radius)
        candidates = np.split(
            row_idx, np.searchsorted(query_idx, np.arange(1, len(query_batch.ids)))
        )
        yield _rerank_candidates(query_batch, shard, candidates, k)


def _brute_force_knn(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    def score_all_pairs(block: Side, shard: Side) -> Iterator[list[np.ndarray]]:
        yield _rerank_candidates(
            block, shard, [np.arange(len(shard.ids))] * len(block.ids), k
        )

    matches = Tiling.of(queries, rows).apply(
        queries, rows, score_all_pairs, _RESULT_SCHEMA
    )
    return stage_to_parquet(rank_top_k(matches, F.asc("score"), k))


def _rerank_candidates(
    queries: Side, shard: Side, candidates: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Return the `k` nearest candidates for each query. Candidates must be sorted by id."""
    results = []
    for query_id, vector, row_idx in zip(queries.ids, queries.vectors, candidates):
        row_idx = row_idx[shard.ids[row_idx] != query_id]
        diffs = shard.vectors[row_idx]
        diffs -= vector
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), shard.ids[row_idx[top_k]], distances[top_k])
        )
    return [np.concatenate(column) for column in zip(*results)]
