"""Tests for the full-table queries and the pipeline on a synthetic corpus with known defects."""

from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from tallyboard.llm import queries
from tallyboard.operators.reuse import stage_to_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    junk,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows

JUNK_DOC_IDS = set(range(0, 240, 4))
EXACT_COPY = 301
NEAR_COPY = 302
QUOTING = 303
DIGITS = 304


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = Random(1)
    base_texts = {
        id: (junk if id in JUNK_DOC_IDS else prose)(rng, 90, lang_of(id))
        for id in range(240)
    }
    base_texts[7] = prose(rng, 3000)
    return base_texts | {
        EXACT_COPY: base_texts[1],
        NEAR_COPY: f"{base_texts[7]} Kato.",
        QUOTING: f"{prose(rng, 70, 'bb')}\n{base_texts[3]}",
        DIGITS: "1 2 3",
    }


def lang_of(id: int) -> str:
    return "aa" if id % 3 else "bb"


def write_corpus(
    spark, data_dir, texts, lang=lang_of, good=lambda id: id not in JUNK_DOC_IDS
) -> str:
    docs_df = make_documents_df(
        spark, [(id, text, lang(id)) for id, text in texts.items()]
    )
    docs_df.drop(*CONFLICTING_COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(id, int(good(id))) for id in range(240)]
    labels_df = spark.createDataFrame(label_rows, ["doc_id", "quality"])
    labels_df.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_removes_known_defects_and_handles_edge_cases(spark, folder, texts):
    docs_df = input_df = make_documents_df(
        spark, [*texts.items(), *make_edge_case_rows()]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_to_parquet(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            dict(
                collect_sorted_rows(
                    docs_df.filter("doc_id BETWEEN 0 AND 999"), "doc_id", "text"
                )
            )
        )
    assert stage_outputs[0] == {id: text for id, text in texts.items() if id != DIGITS}
    assert set(stage_outputs[0]) - set(stage_outputs[1]) == JUNK_DOC_IDS
    assert set(stage_outputs[1]) - set(stage_outputs[2]) == {EXACT_COPY, NEAR_COPY}
    assert stage_outputs[3] == stage_outputs[2] | {
        QUOTING: texts[QUOTING].removesuffix(f"\n{texts[3]}")
    }
    assert docs_df.filter("n_chars <> length(text) OR n_words <> 'extra'").isEmpty()

    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    first_chunk_counts = Counter(row.doc_id for row in packed_rows if row.piece == 0)
    assert (
        first_chunk_counts == Counter(row.doc_id for row in docs_df.collect())
        and first_chunk_counts[9009] == 1
    )
    assert all(crc32(row.ids) == row.ids_crc32 for row in packed_rows)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()


def test_held_out_labels_do_not_leak_into_predictions(spark, folder, texts, tmp_path):
    def assign_fold(id: int, num_folds: int) -> int:
        return crc32(str(id).encode()) % num_folds

    relabelled_dir = write_corpus(
        spark,
        tmp_path,
        texts,
        lang=lambda id: "zz" if assign_fold(id, 4) == 2 else lang_of(id),
        good=lambda id: (id in JUNK_DOC_IDS) == (assign_fold(id, 3) == 1),
    )
    cases = [(queries.document_languages, 4, 2), (queries.document_quality, 3, 1)]
    for query, num_folds, held_out_fold in cases:
        actual = collect_sorted_rows(query(spark, folder))
        assert actual == collect_sorted_rows(query(spark, relabelled_dir))
        assert [row[:2] for row in actual] == [
            (id, assign_fold(id, num_folds) == held_out_fold) for id in texts
        ]


def test_digests_match_retained_words_and_decoded_text(spark, tmp_path):
    passage = "a b c d e f g h i j k l m"
    texts = {
        1: f"\t{passage} \r\n",
        2: f" é\x0b\x0cx {passage}\xa0 {passage}\ny  z",
        3: None,
    }
    data_dir = write_corpus(spark, tmp_path, texts)

    def hash_text(text: str | None) -> str:
        return sha256((text or "").encode()).hexdigest()

    assert collect_sorted_rows(queries.repeated_passages_removed(spark, data_dir)) == [
        (1, 13, 0, hash_text(passage)),
        (2, 30, 13, hash_text(f"é x {passage}\xa0 y z")),
        (3, 0, 0, hash_text("")),
    ]
    decoded_digests = collect_sorted_rows(
        queries.token_round_trip(spark, data_dir), "doc_id", "decoded_sha256"
    )
    assert decoded_digests == [(id, hash_text(text)) for id, text in texts.items()]


def test_hashes_retained_words_without_regex_scan(spark, tmp_path, capsys):
    # Synthetic control characters and uncommon spaces. Only ASCII whitespace delimits words.
    texts = {1: "a\x1cb\x85c\u2003d\x00 \x0b\x0c\r\n\te ", 2: " \n "}
    digests_df = queries.repeated_passages_removed(
        spark, write_corpus(spark, tmp_path, texts)
    )
    assert collect_sorted_rows(digests_df) == [
        (1, 2, 0, sha256("a\x1cb\x85c\u2003d\x00 e".encode()).hexdigest()),
        (2, 0, 0, sha256(b"").hexdigest()),
    ]
    digests_df.explain()
    assert "regexp" not in capsys.readouterr().out
