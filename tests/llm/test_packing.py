"""Tests for sequence packing, using brute-force bin selection and document round trips."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyboard.llm.fragments import build_text_encoder, tokenizer_file
from tallyboard.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    pack_sum_of_squares,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support import collect_sorted_rows

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id long, piece int, length long, offset string"
EDGE_CASE_STRINGS = [
    *" \n\x0b\xa0\x1c'sAΣİ1<\u0301\u0338\u0344\u1100\u1161\ufb2c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    spec = tokenizer_file(request.param).read_text(encoding="utf-8")
    return build_text_encoder(spec), Tokenizer.from_str(spec)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder(pa.array(texts, pa.string())).to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_bin_selection_minimizes_sum_of_squares():
    lengths = np.random.default_rng(1).integers(1, 31, 400)
    gaps = []
    for length, (bin_index, offset) in zip(lengths, pack_sum_of_squares(lengths, 30)):
        candidates = []
        for gap in {gap for gap in gaps if gap >= length}:
            counts = Counter(gaps) - Counter([gap]) + Counter([gap - length])
            candidates.append(
                (sum(count**2 for size, count in counts.items() if size), gap)
            )
        if not candidates:
            gaps.append(30)
        assert gaps[bin_index] == 30 - offset == min(candidates, default=(0, 30))[1]
        gaps[bin_index] -= length


def test_packed_tokens_match_reference_tokenizer(spark):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    rows = [
        (id, prose(rng, rng.randint(1, 150), "bb")) for id in range(60)
    ] + make_edge_case_rows()
    rows += [
        (70, "a " * 255),
        (71, "a " * 256),
        (72, "ΟΔΟΣ İ it 's \u0301 <|endoftext|>x 1½"),
    ]
    expected = []
    for id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 256)):
            chunk = token_ids[start : start + 256]
            expected.append((id, piece, start, len(chunk), chunk.tobytes()))

    packed_df = pack(
        tokenize_and_chunk(
            make_documents_df(spark, rows), tokenizer_file(TOKENIZER_FILE), 1, 256
        ),
        256,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= ceil(sum(row[3] for row in expected) / 256) + 1


def test_multi_pool_packing_is_efficient_with_duplicate_rows(spark):
    rng = Random(3)
    rows = [
        (id, 0, min(int(rng.lognormvariate(6.4, 1)) + 1, 4096), "x")
        for id in range(6000)
    ]
    rows += [(7, 0, 700, "x")] * 3000
    sequences = defaultdict(list)
    for row in pack(
        spark.createDataFrame(rows, PIECE_SCHEMA), pool_sequences=400
    ).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert sum(map(len, sequences.values())) == len(rows)
    assert len(sequences) <= 1.005 * sum(row[2] for row in rows) / 4096


def test_rejects_chunk_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="5000 tokens"):
        pack(spark.createDataFrame([(1, 0, 5000, None)], PIECE_SCHEMA))


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack(
            tokenize_and_chunk(
                make_documents_df(spark, []), tokenizer_file(TOKENIZER_FILE), 1
            )
        )
    ).isEmpty()
