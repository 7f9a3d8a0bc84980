"""Utilities for processing full texts within a task, in size-bounded slices of rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 13


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `max_bytes` of `column`. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_in_budget = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(rows_in_budget, 1), SLICE_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` to each slice of rows, returning a `return_type` column."""

    @F.arrow_udf(return_type)
    def map_slices(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, rows)):
            yield func(*batch.columns)

    return map_slices(F.struct(sanitize_text(text).alias("text"), *extra_cols))


def map_characters(
    texts: pa.Array, func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map every character through `func`, returning the flat values and each text's offset."""
    code_points = np.frombuffer(
        from_binary(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    present = np.flatnonzero(lookup)
    lookup[present] = [func(chr(code_point)) for code_point in present]
    return lookup.take(code_points), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    Words are indexed across the whole batch, and `offsets` marks the boundaries between texts.
    `starts` and `ends` are each word's byte offsets into `data`, the UTF-8 buffer.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = from_binary(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        before = np.append(False, self._inside)
        after = np.append(self._inside, False)
        is_boundary = before != after
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & after)
        self.ends = np.flatnonzero(is_boundary & before)
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.BinaryArray:
        return to_binary(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def windows(self, counts: np.ndarray, widths: np.ndarray | int) -> Iterator[bytes]:
        """Yield each text's first `counts` windows of `widths` words, joined by single spaces."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        normalized = np.full(offsets[-1], 0x20, np.uint8)
        normalized[is_word_byte] = self.data[self._inside]
        joined = normalized.tobytes()
        starts = offsets[concat_ranges(self.offsets[:-1], counts)]
        ends = offsets[concat_ranges(self.offsets[:-1] + widths, counts)] - 1
        return (joined[start:end] for start, end in zip(starts.data, ends.data))
