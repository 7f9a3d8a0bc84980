"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within Hamming distance d match in at least 8 - d of their bytes. Candidate pairs come
from an inverted index that maps (position, byte) to distinct fingerprints. They are filtered by
their number of matching bytes and then verified by Hamming distance.

The same guarantee keeps the index small: the first matching byte must be in the first d + 1
positions, so only those are indexed. An oversized posting list is split by intersecting it with the
lists for each possible position of the next match. No match is missed, and candidate pairs are
never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyboard.llm.frames import unique_column_name
from tallyboard.llm.ragged import lengths_to_offsets, segment_ids, find_run_offsets
from tallyboard.llm.texts import Words, map_texts
from tallyboard.operators.graphs import connected_components
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.reuse import stage_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_FINGERPRINT_BYTES = 8
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words is a single
    shingle. A text that is null or has no words gets fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, width=shingle_words), "long", text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    The component ID is the smallest doc_id in the row's connected component. Texts without words
    all have fingerprint 0, so they share a component. A row with a null doc_id is matched normally
    but never supplies the component ID. Duplicate rows are preserved. Other columns are ignored.
    """
    rows, groups = _group_by_fingerprint(documents, shingle_words, max_distance)
    component_ids = groups.selectExpr("fingerprint", "keeper.doc_id AS component_id")
    return join_dimension(rows, component_ids, "fingerprint").select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group, choosing the smallest doc_id (nulls last)."""
    _, groups = _group_by_fingerprint(documents, shingle_words, max_distance)
    join_key = unique_column_name(documents, "row")
    # A string key lets the deduplication and the join share one shuffle.
    canonical_keys = groups.filter("leads").select(
        F.col("keeper").cast("string").alias(join_key)
    )
    deduplicated = documents.withColumn(
        join_key, _row_key().cast("string")
    ).dropDuplicates([join_key])
    return deduplicated.join(canonical_keys, join_key, "left_semi").drop(join_key)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_list_size: int = 2048
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as all near-duplicate pairs.

    Expects distinct fingerprints. Posting lists longer than `max_list_size` are split to bound the
    work per fingerprint.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    postings = _build_posting_lists(fingerprints, max_distance, max_list_size)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for list_ids, members in _iter_complete_posting_lists(batches):
            yield _link_near_pairs(list_ids, members, max_distance)

    sorted_postings = postings.repartition("list").sortWithinPartitions("list")
    return sorted_postings.mapInArrow(emit_edges, "a long, b long")


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = np.fromiter(
        map(xxh64_intdigest, words.windows(counts, widths), repeat(_SEED)), "<u8"
    )
    bin_offsets = segment_ids(lengths_to_offsets(counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view("<i8")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows sharing a doc_id. The smallest key is canonical."""
    return F.expr(
        "struct(isnull(doc_id) AS unnamed, bigint(doc_id) AS doc_id, xxhash64(text) AS version)"
    )


def _group_by_fingerprint(
    documents: DataFrame, width: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's canonical row (`keeper`)."""
    rows = stage_to_parquet(
        documents.select(
            _row_key().alias("row"), fingerprint("text", width).alias("fingerprint")
        )
    )
    fingerprints = stage_to_parquet(
        rows.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    components = connected_components(build_spanning_edges(fingerprints, max_distance))
    members = stage_to_parquet(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
    assignments = join_dimension(members, canonical_keys, "component").select(
        "fingerprint", "keeper"
    )
    groups = fingerprints.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(keeper, first) AS keeper",
        "keeper IS NULL OR keeper = first AS leads",
    )
    return rows, stage_to_parquet(groups)


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build (`list`, `fingerprint`) postings so that every near-duplicate pair shares a list."""
    to_split = fingerprints.selectExpr("0L AS list", "fingerprint", "-1 AS position")
    finalized = []
    for num_matches in range(1, _FINGERPRINT_BYTES - max_distance + 1):
        # A near-duplicate pair has at most max_distance mismatched bytes before this match.
        positions = f"explode(sequence(position + 1, {num_matches - 1 + max_distance})) AS position"
        postings = to_split.selectExpr("list", "fingerprint", positions).withColumn(
            "list",
            F.expr(
                "xxhash64(list, position, shiftright(fingerprint, 8 * position) & 255)"
            ),
        )
        if num_matches == _FINGERPRINT_BYTES - max_distance:
            break
        oversized_lists = stage_to_parquet(
            postings.groupBy("list").count().filter(F.col("count") > max_list_size)
        )
        if oversized_lists.isEmpty():
            break
        finalized.append(join_dimension(postings, oversized_lists, "list", "left_anti"))
        to_split = stage_to_parquet(
            join_dimension(postings, oversized_lists, "list", "left_semi")
        )
    return reduce(DataFrame.unionByName, finalized, postings).select(
        "list", "fingerprint"
    )


def _iter_complete_posting_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted postings so that no posting list crosses a batch boundary."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["list"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete
    yield buffer


def _link_near_pairs(
    list_ids: np.ndarray, members: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Union the near-duplicate pairs in each list and return edges from members to their roots."""
    offsets = find_run_offsets(list_ids)
    roots = np.arange(len(members))
    num_following = np.repeat(offsets[1:], np.diff(offsets)) - roots - 1
    left = roots.copy()
    for step in range(1, num_following.max(initial=0) + 1):
        left = left[num_following[left] >= step]
        diff_bits = (members[left] ^ members[left + step]).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_sets(roots, verified, verified + step)
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch({"a": members[non_roots], "b": members[roots[non_roots]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to its root."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
