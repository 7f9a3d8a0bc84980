"""Cached tokenization that avoids re-encoding repeated words within a task."""

import json
import os
from array import array
from collections.abc import Callable, Iterable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tallyboard.llm.ragged import from_binary, to_binary
from tallyboard.llm.texts import Words

# Token ids are serialized as binary values, in the layout that training jobs memory-map.
TOKEN_DTYPE = np.dtype("<u4")
TOKENIZED_SLICE_BYTES = 4 << 20

_REMEMBERED_BYTES = 48 << 20
_NORMALIZE_BATCH_SIZE = 256


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


class CachedEncoder:
    """Memoizes a function from strings to token ids, so that only cache misses are encoded.

    The cache is two Arrow arrays, which hold a million words in a few tens of megabytes. When it
    is full, the newer half is evicted, because frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[list[str]], pa.BinaryArray]):
        self._encode = encode
        self._strings = self._ids = pa.array([], pa.binary())

    def __call__(self, strings: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
        """Encode the strings and concatenate their ids within each group defined by `offsets`."""
        dict_array = strings.dictionary_encode()
        num_cached = len(self._strings)
        # Build the hash table on the incoming strings (the smaller side) and probe with the cache.
        matches = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = num_cached + np.arange(len(misses))
        new_ids = self._encode(
            misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._strings = pa.concat_arrays([self._strings, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids, byte_offsets = from_binary(
            self._ids.take(cache_indices).take(dict_array.indices)
        )
        if self._strings.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._strings, self._ids = (
                self._strings[: num_cached // 2],
                self._ids[: num_cached // 2],
            )
        return to_binary(ids, byte_offsets[offsets])


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build a function that encodes full texts to token ids from any `tokenizers` JSON definition.

    If the tokenizer drops whitespace and splits on a regex, its normalizer and model run only on
    distinct words, which is many times faster than encoding each text directly.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_fallback(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if (pattern := _word_pattern(spec)) is None:
        return lambda texts: serialize_token_ids(
            map(encode_fallback, texts.to_pylist())
        )
    find_words_and_spaces = regex.compile(f" |{pattern}").findall
    normalize = tokenizer.normalizer.normalize_str
    tokenize = tokenizer.model.tokenize
    added_prefixes = {t["content"][0] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()

    @CachedEncoder
    def encode_words(words: list[str]) -> pa.BinaryArray:
        byte_words = (
            word.encode().strip().decode("latin-1").translate(alphabet)
            for word in words
        )
        return serialize_token_ids(
            [token.id for token in tokenize(word)] for word in byte_words
        )

    def encode_plain(fragments: list[str]) -> pa.BinaryArray:
        words = []
        for start in range(0, len(fragments), _NORMALIZE_BATCH_SIZE):
            joined = " ".join(fragments[start : start + _NORMALIZE_BATCH_SIZE])
            words += find_words_and_spaces(f" {normalize(joined)}")
        words = pa.array(words, pa.binary())
        fragment_starts = np.flatnonzero(pc.equal(words, b" "))
        if len(fragment_starts) != len(fragments):
            return serialize_token_ids(map(encode_fallback, fragments))
        return encode_words(words, np.append(fragment_starts, len(words)))

    @CachedEncoder
    def encode_fragments(fragments: list[str]) -> pa.BinaryArray:
        # Fall back to the full tokenizer for non-printable characters and possible added tokens.
        is_plain = np.array(
            [f.isprintable() and added_prefixes.isdisjoint(f) for f in fragments], bool
        )
        fallback_ids = serialize_token_ids(
            map(encode_fallback, compress(fragments, ~is_plain))
        )
        ids = pa.concat_arrays(
            [fallback_ids, encode_plain(list(compress(fragments, is_plain)))]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def encode_texts(texts: pa.Array) -> pa.BinaryArray:
        fragments = Words(texts)
        return encode_fragments(fragments.strings(), fragments.offsets)

    return encode_texts


def serialize_token_ids(sequences: Iterable[list[int]]) -> pa.BinaryArray:
    """Serialize each list of token ids as one binary value."""
    ids, offsets = array("I"), [0]
    for sequence in sequences:
        ids.extend(sequence)
        offsets.append(len(ids))
    return to_binary(
        np.array(ids, TOKEN_DTYPE).view(np.uint8),
        np.array(offsets) * TOKEN_DTYPE.itemsize,
    )


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used in tokenizer files.

    Visible characters map to themselves; other bytes map to code points starting at U+0100.
    """
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _word_pattern(spec: dict) -> str | None:
    """Return the tokenizer's word regex, or None if it is unsupported or matches whitespace."""
    match spec["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            spec["normalizer"]
            and "".join(regex.findall(pattern, " a 1\t.\r\n")) == "a1."
        ):
            is_plain = (
                not t["normalized"] and " " not in t["content"]
                for t in spec["added_tokens"]
            )
            return pattern if all(is_plain) else None
    return None
