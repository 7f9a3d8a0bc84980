"""Byte-level BPE encoding and decoding using the vocabulary and merges of a tokenizer file.

Both operations produce one output row per input row and require no shuffle.
"""

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from os import PathLike
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyboard.llm.fragments import (
    TOKEN_DTYPE,
    TOKENIZED_SLICE_BYTES,
    CachedEncoder,
    byte_alphabet,
    serialize_token_ids,
)
from tallyboard.llm.ragged import from_binary, to_binary
from tallyboard.llm.texts import slice_batches, sanitize_text

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross match boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_SYMBOL = -1
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary:
    """The tokens and ranked merges of a byte-level BPE tokenizer."""

    def __init__(self, spec: dict):
        _require_plain_byte_level(spec)
        ids = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = [ids[character] for character in alphabet]
        # Merge ranks, indexed as [left][right]. The last entry, for `_NO_SYMBOL`, stays empty.
        self._ranks = [{} for _ in range(max(ids.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[ids[left]][ids[right]] = rank
        self._merged = [ids[left + right] for left, right in merges]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        strings = {token_id: token.encode() for token, token_id in self._added.items()}
        for token, token_id in ids.items():
            if token_id not in strings:
                strings[token_id] = bytes(map(char_to_byte.get, token))
        # All out-of-range ids map to the extra empty string at the end.
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 2)])

    @classmethod
    def load(cls, path: str | PathLike) -> "Vocabulary":
        """Load a `tokenizers` JSON file. The file only needs to exist on the driver."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encoder(self) -> Callable[[pa.Array], pa.BinaryArray]:
        """Return a function that encodes texts to token ids, with fragment and word caching.

        An added token that appears literally in a text is encoded as its own id.
        """
        encode_words = CachedEncoder(
            lambda words: serialize_token_ids(map(self._ids_of, words))
        )

        @CachedEncoder
        def encode_fragments(fragments: list[str]) -> pa.BinaryArray:
            words, offsets = [], [0]
            for fragment in fragments:
                words += self._words_of(fragment)
                offsets.append(len(words))
            return encode_words(pa.array(words, pa.binary()), np.array(offsets))

        def encode_texts(texts: pa.Array) -> pa.BinaryArray:
            data, text_offsets = from_binary(texts)
            splits = _fragment_bounds(data, text_offsets)
            return encode_fragments(
                to_binary(data, splits), np.searchsorted(splits, text_offsets)
            )

        return encode_texts

    def _words_of(self, text: str) -> list[str]:
        if not any(map(text.__contains__, self._added)):
            return _words(text)
        words = []
        for part in self._split.split(text):
            words += [part] if part in self._added else _words(part)
        return words

    def _ids_of(self, word: str) -> list[int]:
        return (
            [self._added[word]] if word in self._added else self._merge(word.encode())
        )

    def _merge(self, word: bytes) -> list[int]:
        """Apply BPE merges in O(n log n), lowest rank first, breaking ties left to right.

        Symbols form a doubly linked list with a sentinel at each end. A heap entry becomes stale
        once either of its symbols is consumed by another merge, and is skipped when popped.
        """
        ranks, merged_ids = self._ranks, self._merged
        symbols = [_NO_SYMBOL, *map(self._byte_ids.__getitem__, word), _NO_SYMBOL]
        prev_links = list(range(-1, len(word) + 1))
        next_links = list(range(1, len(word) + 3))
        heap = [
            (rank, left)
            for left in range(1, len(word))
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbols[left], symbols[right] = merged_ids[rank], _NO_SYMBOL
            prev_idx = prev_links[left]
            next_idx = next_links[right]
            next_links[left], prev_links[next_idx] = next_idx, left
            if (rank := ranks[symbols[prev_idx]].get(symbols[left])) is not None:
                heappush(heap, (rank, prev_idx))
            if (rank := ranks[symbols[left]].get(symbols[next_idx])) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id` and `ids` (packed little-endian uint32).

    Null text produces no ids. Null and duplicate doc_ids pass through; other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in slice_batches(batches, max_bytes=TOKENIZED_SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            )
        # Free the encoder's memory, since the Python worker may be reused, e.g. for decoding.
        del encoder
        pa.default_memory_pool().release_unused()

    df = documents.select(
        documents["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return df.mapInArrow(encode_batches, "doc_id long, ids binary")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and the decoded `text`.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    strings = vocabulary.strings

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, row_offsets = from_binary(batch["ids"])
            data, offsets = from_binary(
                strings.take(np.minimum(ids.view(TOKEN_DTYPE), len(strings) - 1))
            )
            raw_texts = to_binary(
                data, offsets[row_offsets // TOKEN_DTYPE.itemsize]
            ).to_pylist()
            texts = [text.decode(errors="replace") for text in raw_texts]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    schema = "doc_id long, ids binary, text string"
    return df.select(df["doc_id"].cast("long"), "ids").mapInArrow(
        decode_batches, schema
    )


def _fragment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split texts before each space adjacent to a visible ASCII character.

    No word spans such a boundary.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    has_visible_neighbour = is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:-1])
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & has_visible_neighbour
    return np.flatnonzero(is_boundary)


def _words(text: str) -> list[str]:
    if text.isprintable() or "Cn" not in map(category, text):
        return _PRETOKENIZE_PATTERN.findall(text)
    # Regex engines disagree on recently added Unicode letters, so defer to `tokenizers` for those.
    return [
        word
        for word, _ in Split(
            Regex(_PRETOKENIZE_PATTERN.pattern), "isolated"
        ).pre_tokenize_str(text)
    ]


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec["added_tokens"]
    if (
        (spec["model"].get("type", "BPE"), pre_tokenizer.get("type"))
        != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(spec["model"].get(option) for option in _MODEL_OPTIONS)
        or any(
            " " in t["content"] or any(map(t.get, _TOKEN_OPTIONS)) for t in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers, without a normalizer, can be read"
        )
