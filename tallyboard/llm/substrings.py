"""Cross-document substring deduplication, doubling the window length at each level.

A window of words can occur in two documents only if all its subwindows do. Each level therefore
keeps only the passages in which every window is shared, and the next level checks windows twice as
long within them. Short windows are numerous and only act as a filter, so a short hash is enough.
The few full-width candidates are verified with 96 hash bits in addition to their bucket.

A filter level does not need to look up every short window inside a full-width one. It uses only the
anchor: the longest in bytes, which is the least likely to match by chance. The anchor depends only
on the words, so equal windows have equal anchors and no duplicate is missed. Adjacent windows
usually share an anchor.

Each task splits its text into slices. A slice resolves duplicates locally where possible and emits
one lookup request per distinct window, so even a passage found in a third of the corpus causes no
bucket skew. Requests from many slices are collected in a buffer (identified by the `parcel` column)
and packed into one row per bucket. With one row per slice and bucket, row overhead would outweigh
the window data on a large corpus. A window is identified by its index within its buffer.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tallyboard.llm.frames import unique_column_name, stage_with_shuffle_cleanup
from tallyboard.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    to_binary,
    to_lists,
)
from tallyboard.llm.texts import Words, map_texts, slice_batches, sanitize_text

WINDOW_WORDS = 13
INITIAL_WINDOW_WORDS = 4
BUCKET_BYTES = 4 << 20

# A passage is keyed by doc_id and `part`. The upper 32 bits of `part` are a hash of the document
# text, which distinguishes rows sharing a doc_id. The lower 32 are the passage's first word index.
_WORD_INDEX_MASK = (1 << 32) - 1
_SLICE_BYTES = 2 << 20
_BUFFER_BYTES = 32 << 20
_BUFFER_WINDOWS = 4 << 20

# Hashing makes dozens of passes over its arrays; this chunk size keeps them in the CPU cache.
_HASHED_BYTES = 256 << 10
_HASH_MULTIPLIERS = np.array(
    [
        [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9],
        [0xC2B2AE3D27D4EB4F, 0x94D049BB133111EB],
    ],
    np.uint64,
)

# Message kinds. Lookup requests go to hash buckets; the rest are routed to the originating buffer.
#   _QUESTIONS: lookup requests for windows.
#   _SHARED: windows found to be shared, either by a lookup or locally.
#   _ECHOES: duplicates within one document, which reuse the first occurrence's lookup result.
#   _STRETCHES: the number of full-width windows in each window group.
#   _PASSAGES: each passage's key and its `count` of full-width windows.
_QUESTIONS, _SHARED, _ECHOES, _STRETCHES, _PASSAGES = range(5)
_WINDOW_DTYPE = np.dtype("<u4")
_WINDOW_GROUP_DTYPE = np.dtype("u1")
_FILTER_DTYPE = np.dtype([("window", _WINDOW_DTYPE), ("hash", "<u4")])
_VERIFY_DTYPE = np.dtype([*_FILTER_DTYPE.descr, ("check", "<u8"), ("doc_id", "<i8")])
_DUPLICATE_REF_DTYPE = np.dtype([("window", _WINDOW_DTYPE), ("asked", _WINDOW_DTYPE)])
_PASSAGE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("part", "<i8"), ("count", _WINDOW_DTYPE)]
)

# Records are serialized as binary, which Spark copies in bulk. Lists are converted element by
# element, and converting a column of null lists is quadratic in the number of rows in a group.
_MESSAGE_SCHEMA = pa.schema(
    {
        "parcel": pa.int64(),
        "bucket": pa.int64(),
        "kind": pa.int8(),
        "records": pa.binary(),
    }
)


class _Level(NamedTuple):
    """Parameters for one filter or verification level.

    Windows of `length` words represent full windows of `width` words, and runs of at least
    `min_words` words are kept. `deciding` marks the verification level, where a window matches only
    if the other document has a smaller doc_id.
    """

    length: int
    width: int
    min_words: int
    deciding: bool = False


def remove_repeated_spans(
    documents: DataFrame, width: int = WINDOW_WORDS, with_counts: bool = False
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each row's `text`.

    A removed span is replaced by a newline if it contained one, otherwise by a space. Null texts
    and texts without repeats are unchanged, and fully duplicated texts become empty. Other columns
    pass through. `with_counts` adds or replaces `n_words` and `n_removed`.
    """
    join_key = unique_column_name(documents, "document")
    temp_col = unique_column_name(documents, "cuts")
    spans = find_repeated_spans(documents, width).groupBy(
        F.struct("doc_id", "version").alias(join_key)
    )
    spans = spans.agg(F.collect_list(F.struct("first", "stop")).alias(temp_col))
    key_expr = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_version_hash().alias("version"),
    )
    return_type = "struct<text: string, n_words: long, n_removed: long>"
    result = documents.withColumn(join_key, key_expr).join(spans, join_key, "left")
    result = result.withColumn(
        temp_col, map_texts(_remove_spans, return_type, "text", F.col(temp_col))
    )
    columns = {"text": F.when(F.isnotnull("text"), F.col(temp_col)["text"])}
    if with_counts:
        columns |= {name: F.col(temp_col)[name] for name in ("n_words", "n_removed")}
    return result.withColumns(columns).drop(join_key, temp_col)


def find_repeated_spans(
    documents: DataFrame,
    width: int = WINDOW_WORDS,
    initial_length: int = INITIAL_WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Find spans covered by `width`-word windows that occur in a document with a smaller doc_id.

    Each row has the `doc_id`, a hash of its text as `version`, and the word range [`first`, `stop`).
    Spans may overlap. Rows sharing a doc_id never match each other, and rows with a null doc_id are
    ignored. Doubling stops at `width` because longer repeats cover no additional words. Each task
    holds the windows for about `bucket_bytes` of text at a time.
    """
    filter_lengths = takewhile(
        lambda length: length < width, _iter_doubling_lengths(initial_length)
    )
    *_, (_, candidates) = _iter_candidate_levels(
        documents, [*filter_lengths, width], bucket_bytes, width
    )
    shared_runs = _find_shared_runs(
        candidates, _Level(width, width, width, deciding=True), bucket_bytes
    )
    spans = shared_runs.select(
        "doc_id", "part", F.inline(F.arrays_zip("first", "stop"))
    )
    return spans.selectExpr(
        "doc_id",
        f"part & ~{_WORD_INDEX_MASK}L AS version",
        f"(part & {_WORD_INDEX_MASK}L) + first AS first",
        f"(part & {_WORD_INDEX_MASK}L) + stop AS stop",
    )


def find_candidate_passages(
    documents: DataFrame, initial_length: int = INITIAL_WINDOW_WORDS
) -> DataFrame:
    """Profile repeat lengths in a corpus by doubling the window length until no candidates remain.

    Each row has the `doc_id`, `first` word index and `text` of a passage of at least `length` words
    in which every window of half that length has a hash match in another document.
    """
    levels = [
        passages.selectExpr(
            f"{length}L AS length",
            "doc_id",
            f"part & {_WORD_INDEX_MASK}L AS first",
            "text",
        )
        for length, passages in _iter_candidate_levels(
            documents, _iter_doubling_lengths(initial_length), BUCKET_BYTES
        )
    ]
    return reduce(DataFrame.unionByName, levels[1:])


def _iter_doubling_lengths(initial_length: int) -> Iterator[int]:
    return (initial_length << level for level in count())


def _text_version_hash() -> Column:
    return F.xxhash64("text").bitwiseAND(~_WORD_INDEX_MASK)


def _iter_candidate_levels(
    documents: DataFrame,
    lengths: Iterable[int],
    bucket_bytes: int,
    width: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the full texts, then the candidate passages at each later length until none remain.

    If the target repeat `width` is given, each level looks up only the anchors of those windows.
    """
    passages = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        _text_version_hash().alias("part"),
        sanitize_text("text").alias("text"),
    )
    yield 0, passages
    for length, next_length in pairwise(lengths):
        shared_runs = _find_shared_runs(
            passages, _Level(length, width or length, next_length), bucket_bytes
        )
        with_runs = passages.join(
            shared_runs.dropDuplicates(["doc_id", "part"]), ["doc_id", "part"]
        )
        passages = stage_with_shuffle_cleanup(
            with_runs.mapInArrow(
                _extract_run_passages, "doc_id long, part long, text string"
            )
        )
        yield next_length, passages
        if passages.isEmpty():
            return


def _find_shared_runs(
    passages: DataFrame, level: _Level, bucket_bytes: int
) -> DataFrame:
    """Find each passage's runs of words in which every window tested at this level is shared."""
    total_bytes = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    emit_requests = partial(
        _emit_lookup_requests, level, total_bytes // bucket_bytes + 1
    )

    def resolve_bucket(requests: pa.Table) -> pa.Table:
        is_passthrough = requests["bucket"][0].as_py() < 0
        return (
            requests
            if is_passthrough
            else _resolve_lookup_requests(requests, level.deciding)
        )

    def merge_responses(responses: pa.Table) -> pa.Table:
        return _merge_windows_into_runs(responses, level.width, level.min_words)

    # Sorting ensures that a slice sees each window in its lowest doc_id first. It also keeps buffer
    # boundaries and IDs deterministic when a task is retried after an executor is lost.
    sorted_passages = passages.sortWithinPartitions("doc_id", "part")
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    responses = (
        sorted_passages.mapInArrow(emit_requests, message_schema)
        .groupBy("bucket")
        .applyInArrow(resolve_bucket, message_schema)
    )
    output_schema = "doc_id long, part long, first array<long>, stop array<long>"
    return stage_with_shuffle_cleanup(
        responses.groupBy("parcel").applyInArrow(merge_responses, output_schema)
    )


def _emit_lookup_requests(
    level: _Level, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _MessageBuffer(TaskContext.get().partitionId() << 32)
    for passages in slice_batches(batches, max_bytes=_SLICE_BYTES):
        _buffer_lookup_requests(passages, buffer, level, buckets)
        if buffer.size >= _BUFFER_BYTES or buffer.full_windows >= _BUFFER_WINDOWS:
            yield from buffer.send()
            buffer = _MessageBuffer(buffer.number + 1)
    yield from buffer.send()


class _MessageBuffer:
    """Buffer that combines messages from multiple slices into one row per bucket and kind."""

    def __init__(self, buffer_id: int):
        self.number = buffer_id
        self.windows = 0
        self.full_windows = 0
        self.size = 0
        self._held = []

    def add(
        self, kind: int, records: np.ndarray, buckets: np.ndarray | None = None
    ) -> None:
        """Buffer records for `buckets`, defaulting to this buffer's own pass-through bucket."""
        buckets = np.full(len(records), ~self.number) if buckets is None else buckets
        offsets = find_run_offsets(buckets)
        self._held.append(
            _encode_messages(self.number, buckets[offsets[:-1]], kind, records, offsets)
        )
        self.size += self._held[-1].nbytes

    def send(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffer, preserving the insertion order of the records within each row."""
        pending, self._held = (
            pa.Table.from_batches(self._held, _MESSAGE_SCHEMA).combine_chunks(),
            [],
        )
        pending = pending.sort_by([("bucket", "ascending"), ("kind", "ascending")])
        for batch in pending.to_batches():
            buckets = batch["bucket"].to_numpy()
            kinds = batch["kind"].to_numpy()
            (data, offsets), group_offsets = from_binary(
                batch["records"]
            ), find_run_offsets(buckets, kinds)
            starts = group_offsets[:-1]
            merged = _encode_messages(
                self.number,
                buckets[starts],
                kinds[starts],
                data,
                offsets[group_offsets],
            )
            yield from slice_batches([merged], "records")


def _buffer_lookup_requests(
    passages: pa.RecordBatch, buffer: _MessageBuffer, level: _Level, buckets: int
) -> None:
    """Buffer one lookup request per distinct window in a slice and resolve duplicates locally."""
    chunks = [
        _build_window_groups(batch, level)
        for batch in slice_batches([passages], max_bytes=_HASHED_BYTES)
    ]
    counts, group_sizes, doc_ids, *keys = map(np.concatenate, zip(*chunks))
    order = _argsort_hashes(keys[0])
    verify = level.deciding
    keys, doc_ids = [key[order] for key in keys], doc_ids[order]
    windows = order + buffer.windows
    offsets = find_run_offsets(*keys)
    buffer.windows += len(windows)
    buffer.full_windows += counts.sum()

    unique_idx = offsets[:-1]
    hashes = keys[0][unique_idx]
    fields = [windows[unique_idx], hashes.astype(np.uint32)]
    if verify:
        fields += [keys[1][unique_idx], doc_ids[unique_idx]]
    requests = np.rec.fromarrays(fields, _VERIFY_DTYPE if verify else _FILTER_DTYPE)
    buffer.add(_QUESTIONS, requests, (hashes >> 32) * buckets >> 32)

    first_idx = np.repeat(unique_idx, np.diff(offsets))
    duplicate_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    is_later_doc = doc_ids[duplicate_idx] > doc_ids[first_idx[duplicate_idx]]
    cross_doc = duplicate_idx[is_later_doc]
    same_doc = duplicate_idx[~is_later_doc]
    shared_idx = (
        cross_doc
        if verify
        else np.append(
            cross_doc, first_idx[cross_doc][find_run_offsets(first_idx[cross_doc])[:-1]]
        )
    )
    buffer.add(_SHARED, windows[shared_idx].astype(_WINDOW_DTYPE))
    buffer.add(
        _ECHOES,
        np.rec.fromarrays(
            [windows[same_doc], windows[first_idx[same_doc]]], _DUPLICATE_REF_DTYPE
        ),
    )
    buffer.add(_STRETCHES, group_sizes)
    passage_fields = [
        passages["doc_id"].to_numpy(),
        passages["part"].to_numpy(),
        counts,
    ]
    buffer.add(_PASSAGES, np.rec.fromarrays(passage_fields, _PASSAGE_DTYPE))


def _build_window_groups(passages: pa.RecordBatch, level: _Level) -> list[np.ndarray]:
    """Return each passage's full-width window count, then each group's size, doc_id and hashes.

    The windows in a group share one lookup result. A group is a run of adjacent windows with the
    same anchor when filtering, or a single window when verifying.
    """
    words = Words(passages["text"])
    doc_ids = passages["doc_id"].to_numpy()
    counts = np.maximum(words.counts - level.width + 1, 0)
    windows = concat_ranges(words.offsets[:-1], counts)
    passage_offsets = lengths_to_offsets(counts)
    if level.deciding:
        keys = [_window_hashes(words, level.length, seed)[windows] for seed in (0, 1)]
        return [
            counts,
            np.ones(len(windows), _WINDOW_GROUP_DTYPE),
            doc_ids.repeat(counts),
            *keys,
        ]
    anchors = _select_anchors(words, level.length, level.width)[windows]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[passage_offsets] = is_boundary[:: np.iinfo(_WINDOW_GROUP_DTYPE).max] = (
        True
    )
    offsets = np.flatnonzero(is_boundary)
    anchors = anchors[offsets[:-1]]
    doc_ids = doc_ids.repeat(np.diff(np.searchsorted(offsets, passage_offsets)))
    return [
        counts,
        np.diff(offsets).astype(_WINDOW_GROUP_DTYPE),
        doc_ids,
        _combine_hashes(anchors, anchors, 0),
    ]


def _select_anchors(words: Words, length: int, width: int) -> np.ndarray:
    """Return the packed byte size and hash of the longest `length`-word subwindow per window."""
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    sizes = np.minimum(byte_offsets[length:] - byte_offsets[:-length], 255).view(
        np.uint64
    )
    ranks = sizes << 56 | _window_hashes(words, length, 0) >> 8
    return _reduce_windows(np.maximum, ranks, width - length + 1)


def _window_hashes(words: Words, length: int, seed: int) -> np.ndarray:
    """Hash each sliding window of `length` words to 64 bits. Seeds 0 and 1 are independent."""
    return _reduce_windows(
        partial(_combine_hashes, seed=seed), _word_hashes(words, seed), length
    )


def _reduce_windows(combine: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """Reduce each sliding window by combining the results of its (possibly overlapping) halves."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_hashes(words: Words, seed: int) -> np.ndarray:
    """Hash words by their first and last 8 bytes, hashing only those over 16 bytes individually."""
    data = words.data.tobytes() + bytes(8)
    sizes = words.ends - words.starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    excess_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    prefixes = uint64_view[words.starts] << excess_bits
    suffixes = uint64_view[np.maximum(words.ends - 8, words.starts)] << excess_bits
    long_words = np.flatnonzero(sizes > 16)
    byte_ranges = zip(words.starts[long_words].data, words.ends[long_words].data)
    hashes = (xxh3_64_intdigest(data[start:end], seed) for start, end in byte_ranges)
    suffixes[long_words] = np.fromiter(hashes, "<u8")
    return _combine_hashes(
        _combine_hashes(sizes.view(np.uint64), prefixes, seed), suffixes, seed
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    hashes = left * _HASH_MULTIPLIERS[seed, 0]
    hashes ^= hashes >> 29
    hashes += right
    hashes *= _HASH_MULTIPLIERS[seed, 1]
    hashes ^= hashes >> 32
    return hashes


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit hashes by their upper bits, using at least 32 of them.

    The index is packed into the lower bits because `sort` is several times faster than `argsort`.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).view(np.int64)


def _group_equal_windows(
    check_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal windows, and the group offsets in that order.

    Sorting by both keys is several times slower, so it is done only when check hashes collide.
    """
    order = np.argsort(check_hashes)
    sorted_checks = check_hashes[order]
    group_offsets = find_run_offsets(sorted_checks, hashes[order])
    if len(group_offsets) > len(find_run_offsets(sorted_checks)):
        order = np.lexsort([hashes, check_hashes])
        group_offsets = find_run_offsets(sorted_checks, hashes[order])
    return order, group_offsets


def _resolve_lookup_requests(requests: pa.Table, verify: bool) -> pa.Table:
    records, offsets = _decode_messages(
        requests, _VERIFY_DTYPE if verify else _FILTER_DTYPE
    )
    is_shared = np.zeros(len(records), bool)
    if verify:
        order, group_offsets = _group_equal_windows(
            records["check"].copy(), records["hash"].copy()
        )
        doc_ids = records["doc_id"][order]
        is_shared[order] = doc_ids > np.minimum.reduceat(
            doc_ids, group_offsets[:-1]
        ).repeat(np.diff(group_offsets))
    else:
        # When filtering, a window counts as shared as soon as two slices request it.
        order = _argsort_hashes(records["hash"].astype(np.uint64) << 32)
        duplicate_idx = np.flatnonzero(np.diff(records["hash"][order]) == 0)
        is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    shared_idx = np.flatnonzero(is_shared)
    offsets = np.searchsorted(shared_idx, offsets)
    buffer_ids = requests["parcel"].to_numpy()
    responses = _encode_messages(
        buffer_ids, ~buffer_ids, _SHARED, records["window"][shared_idx], offsets
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _encode_messages(
    buffer_id, bucket, kind, records: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Serialize each segment of records as a row. Header values may be scalar or per row."""
    headers = [
        np.full(len(offsets) - 1, values) for values in (buffer_id, bucket, kind)
    ]
    payloads = to_binary(np.frombuffer(records, np.uint8), offsets * records.itemsize)
    return pa.record_batch([*headers, payloads], schema=_MESSAGE_SCHEMA)


def _decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into a flat record array and its row offsets."""
    data, offsets = from_binary(messages["records"].combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


def _merge_windows_into_runs(
    responses: pa.Table, width: int, min_words: int
) -> pa.Table:
    """Merge a buffer's consecutive shared windows into runs of words."""
    dtypes = {
        _SHARED: _WINDOW_DTYPE,
        _ECHOES: _DUPLICATE_REF_DTYPE,
        _STRETCHES: _WINDOW_GROUP_DTYPE,
        _PASSAGES: _PASSAGE_DTYPE,
    }
    windows, duplicate_refs, group_sizes, passages = (
        _decode_messages(responses.filter(pc.equal(responses["kind"], kind)), dtype)[0]
        for kind, dtype in dtypes.items()
    )
    passage_offsets = lengths_to_offsets(passages["count"])
    is_shared = np.zeros(len(group_sizes), bool)
    is_shared[windows] = True
    is_shared[duplicate_refs["window"]] = is_shared[duplicate_refs["asked"]]
    is_shared = is_shared.repeat(group_sizes)
    before = np.append(False, is_shared)
    after = np.append(is_shared, False)
    is_boundary = before != after
    is_boundary[passage_offsets] = True
    first = np.flatnonzero(is_boundary & after)
    stop = np.flatnonzero(is_boundary & before) + width - 1
    keep_mask = stop - first >= min_words
    passage_idx = np.searchsorted(passage_offsets, first[keep_mask], "right") - 1
    list_offsets = find_run_offsets(passage_idx)
    return pa.table(
        {
            "doc_id": passages["doc_id"][passage_idx[list_offsets[:-1]]],
            "part": passages["part"][passage_idx[list_offsets[:-1]]],
            "first": to_lists(
                first[keep_mask] - passage_offsets[passage_idx], list_offsets
            ),
            "stop": to_lists(
                stop[keep_mask] - passage_offsets[passage_idx], list_offsets
            ),
        }
    )


def _extract_run_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each run of words as a separate passage."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        (first, offsets), (stop, _) = from_lists(batch["first"]), from_lists(
            batch["stop"]
        )
        row_idx, data = segment_ids(offsets), words.data.tobytes()
        starts = words.starts[words.offsets[row_idx] + first]
        ends = words.ends[words.offsets[row_idx] + stop - 1]
        texts = [data[start:end] for start, end in zip(starts.data, ends.data)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "part": batch["part"].to_numpy()[row_idx] + first,
                "text": pa.array(texts, pa.string()),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words(texts)
    results = texts.cast(pa.binary()).to_pylist()
    data = words.data.tobytes()
    removed_counts = np.zeros(len(texts), np.int64)
    for row_idx, row_spans in enumerate(spans.to_pylist()):
        if not row_spans:
            continue
        keep_mask = np.ones(words.counts[row_idx], bool)
        for span in row_spans:
            keep_mask[span["first"] : span["stop"]] = False
        boundaries = (
            np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
            + words.offsets[row_idx]
        )
        starts, ends = words.starts[boundaries[::2]], words.ends[boundaries[1::2] - 1]
        gaps = (data[end:start] for end, start in zip(ends, starts[1:]))
        separators = [b"\n" if b"\n" in gap else b" " for gap in gaps]
        segments = zip(starts, ends, [*separators, b""])
        results[row_idx] = b"".join(
            data[start:end] + sep for start, end, sep in segments
        )
        removed_counts[row_idx] = np.count_nonzero(~keep_mask)
    columns = [pa.array(results, pa.string()), words.counts, removed_counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
