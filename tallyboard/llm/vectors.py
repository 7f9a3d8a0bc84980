"""Compare query vectors against all corpus rows in tiles of bounded size.

Queries are hash-partitioned into blocks and rows into shards; each tile is one block-shard pair.
Neither side is collected or broadcast, so both can scale with the data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyboard.llm.ragged import from_lists, segment_positions, find_run_offsets

BLOCK_QUERIES = 8192
SHARD_VALUES = 1 << 20

_MAX_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Side:
    """The query side or corpus side of a tile, sorted by id."""

    table: pa.Table
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "Side":
        table = table.sort_by("id")
        return cls(
            table, table["id"].to_numpy(), as_matrix(table["vector"], dimensions)
        )

    def strips(self, shard: "Side") -> Iterator["Side"]:
        """Yield query batches sized to keep the score matrix against `shard` small."""
        batch_size = max(_MAX_SCORES_PER_BATCH // len(shard.ids), 1)
        for start in range(0, len(self.ids), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield Side(
                self.table[batch_slice],
                self.ids[batch_slice],
                self.vectors[batch_slice],
            )


@dataclass(frozen=True)
class Tiling:
    """Partitioning scheme for queries and rows; shorter vectors are zero-padded to `dimensions`."""

    blocks: int
    shards: int
    dimensions: int

    @classmethod
    def of(cls, queries: DataFrame, rows: DataFrame) -> "Tiling":
        (query_count, query_dim), (row_count, row_dim) = (
            df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
            for df in (queries, rows)
        )
        dimensions = max(query_dim, row_dim, 1)
        return cls(
            query_count // BLOCK_QUERIES + 1,
            row_count * dimensions // SHARD_VALUES + 1,
            dimensions,
        )

    def apply(
        self,
        queries: DataFrame,
        rows: DataFrame,
        tile_fn: Callable[[Side, Side], Iterator[list[np.ndarray]]],
        output_schema: pa.Schema,
    ) -> DataFrame:
        """Run `tile_fn(queries, rows)` on each tile and combine the column batches it yields."""
        dimensions = self.dimensions

        def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not (len(block) and len(shard)):
                return output_schema.empty_table()
            results = tile_fn(Side.of(block, dimensions), Side.of(shard, dimensions))
            batches = [pa.record_batch(columns, output_schema) for columns in results]
            return pa.Table.from_batches(batches, output_schema)

        blocks = _partition_and_replicate(
            queries, "id", "block", self.blocks, "shard", self.shards
        )
        shards = _partition_and_replicate(
            rows, "row", "shard", self.shards, "block", self.blocks
        )
        tiles = blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        return tiles.applyInArrow(process_tile, from_arrow_schema(output_schema))


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null `vec_id` and an all-finite `embedding`."""
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    return vectors.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))"
    )


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique `row` id so even duplicates spread across shards. Stage the result."""
    return rows.withColumn("row", F.monotonically_increasing_id())


def rank_top_k(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top `k` rows per query with their `rank`, breaking ties by smallest vec_id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def top_k_indices(
    query_indices: np.ndarray, row_indices: np.ndarray, costs: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` lowest-cost pairs per query, breaking ties by earliest row."""
    order = np.lexsort((row_indices, costs, query_indices))
    return order[segment_positions(find_run_offsets(query_indices[order])) < k]


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _partition_and_replicate(
    df: DataFrame,
    key: str,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
