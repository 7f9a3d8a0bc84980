"""Tests for byte-pair encoding: parity with the `tokenizers` library and round trips."""

from random import Random
from struct import pack

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyboard.llm import fragments
from tallyboard.llm.bpe import Vocabulary, decode, encode
from tallyboard.llm.fragments import tokenizer_file
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support import collect_sorted_rows

TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *" \n\t\xa0\x1c\x85\u2003\u180e'sa1½.é漢",
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|",
]


def packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    expected = [
        packed(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert vocabulary.encoder()(pa.array(texts, pa.string())).to_pylist() == expected


def test_pretokenization_matches_reference_across_code_points(vocabulary, library):
    # The suffix merges differently after a letter, a digit, a space or a symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    expected = packed(library.encode(text, add_special_tokens=False).ids)
    assert vocabulary.encoder()(pa.array([text])).to_pylist() == [expected]


def test_full_cache_does_not_change_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(fragments, "_REMEMBERED_BYTES", 3000)
    rng, encoder = Random(3), vocabulary.encoder()
    for text in (prose(rng, 50) for _ in range(20)):
        expected = packed(library.encode(text, add_special_tokens=False).ids)
        assert encoder(pa.array([text])).to_pylist() == [expected]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [*make_edge_case_rows(), (1, prose(Random(1), 300, "cc"))]
    actual = collect_sorted_rows(
        decode(encode(make_documents_df(spark, rows), vocabulary), vocabulary)
    )
    expected = [
        (
            id,
            packed(library.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_random_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = Random(2)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 60000, 500], k=30) for _ in range(100)
    ]
    rows = [*enumerate(map(packed, id_lists)), (100, None)]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), vocabulary
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_file("word_bpe_49k.json"))
