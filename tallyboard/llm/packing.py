"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

`tokenize_and_chunk` produces token chunks, `pack` assigns them to sequences and
`assemble_sequences` concatenates them. The heuristic (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", 2006) keeps the remaining capacities of open sequences varied, so that
most later chunks find an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyboard.llm.fragments import (
    TOKEN_DTYPE,
    TOKENIZED_SLICE_BYTES,
    build_text_encoder,
)
from tallyboard.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    to_binary,
)
from tallyboard.llm.texts import slice_batches, sanitize_text
from tallyboard.operators.reuse import stage_to_parquet

CAPACITY = 4096


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    eos_token_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id` and split into chunks of at most `capacity`.

    Each output row has the `doc_id`, the chunk index (`piece`), its token offset in the document
    (`start`), its `length` and its token `ids` as little-endian 32-bit integers. Null or empty text
    yields only the EOS token. Null and duplicate doc_ids pass through; other columns are ignored.

    `tokenizer_path` points to a `tokenizers` JSON file, which is only needed on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_text_encoder(tokenizer_json)
        for batch in slice_batches(batches, max_bytes=TOKENIZED_SLICE_BYTES):
            yield _build_chunk_batch(
                batch["doc_id"], encoder(batch["text"]), eos_token_id, capacity
            )

    texts = documents.select(
        documents["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    chunks: DataFrame, capacity: int = CAPACITY, pool_sequences: int = 2048
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, overwriting those columns if present.

    Chunks are hash-partitioned into pools of about `pool_sequences` sequences. Each pool is packed
    independently, longest chunk first, and wastes about half a sequence. Duplicate rows are packed
    once per occurrence and are also distributed across pools.
    """
    rows = chunks.drop("sequence_id", "offset")
    # Until chunks are assigned, sequence_id temporarily holds a row id and then the pool id.
    rows = stage_to_parquet(
        rows.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    total_tokens, max_length = rows.agg(F.sum("length"), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens fits no sequence of {capacity}"
        )
    num_pools = (total_tokens or 0) // (capacity * pool_sequences) + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        doc_ids = pool["doc_id"].fill_null(0).to_numpy()
        order = np.lexsort((pool["piece"].to_numpy(), doc_ids, -lengths))
        bin_ids, offsets = pack_sum_of_squares(lengths[order], capacity)[
            np.argsort(order)
        ].T
        sequence_ids = bin_ids * num_pools + pool["sequence_id"].to_numpy()
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    pooled = rows.withColumn(
        "sequence_id", F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools))
    )
    schema = StructType(list(pooled.schema)).add("offset", "long")
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids` and chunk `doc_ids` and `lengths`."""
    sorted_chunks = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items in the given order and return a (bin id, offset) row for each.

    Let n(g) be the number of open bins with gap (remaining capacity) g. Each item goes to the bin
    that minimises the sum of n(g)^2, with ties broken by the smallest gap. A new bin is opened only
    if the item fits in no open bin.
    """
    gap_counts = np.zeros(capacity + 1, np.int32)
    bins_by_gap = defaultdict(list)
    assignments = np.empty((len(lengths), 2), np.int64)
    num_bins = 0
    for item_idx, length in enumerate(lengths.tolist()):
        new_gaps = np.flatnonzero(gap_counts[length:])
        if len(new_gaps):
            cost_deltas = np.where(new_gaps > 0, 2 * gap_counts[new_gaps] + 1, 0) - (
                2 * gap_counts[new_gaps + length] - 1
            )
            gap = int(new_gaps[cost_deltas.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments[item_idx] = bin_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
    return assignments


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, eos_token_id: int, capacity: int
) -> pa.RecordBatch:
    data, offsets = from_binary(encoded)
    offsets = offsets // TOKEN_DTYPE.itemsize
    token_ids = np.insert(data.view(TOKEN_DTYPE), offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_idx = segment_ids(chunk_offsets)
    chunk_idx = segment_positions(chunk_offsets)
    chunk_lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": chunk_lengths,
            "ids": to_binary(
                token_ids.view(np.uint8),
                lengths_to_offsets(chunk_lengths) * TOKEN_DTYPE.itemsize,
            ),
        }
    )
