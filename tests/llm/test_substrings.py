"""Test substring deduplication against a brute-force index of all sliding word windows."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tallyboard.llm.substrings import (
    _group_equal_windows,
    remove_repeated_spans,
    find_repeated_spans,
    find_candidate_passages,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_duplicate_word_positions(rows: list[tuple], width: int) -> list[set[int]]:
    windows = [
        list(zip(*(split_words(text)[offset:] for offset in range(width))))
        for _, text in rows
    ]
    min_id_by_window = {}
    for (id, _), doc_windows in zip(rows, windows):
        for window in doc_windows if id is not None else []:
            min_id_by_window[window] = min(id, min_id_by_window.get(window, id))
    return [
        {
            start + offset
            for start, window in enumerate(doc_windows)
            if id is not None and min_id_by_window[window] < id
            for offset in range(width)
        }
        for (id, _), doc_windows in zip(rows, windows)
    ]


def make_overlapping_corpus() -> list[tuple]:
    """Build texts quoting one source at each length from 2 to 40 words; a third share boilerplate."""
    rng = Random(1)
    source = prose(rng, 300).split()
    boilerplate = prose(rng, 20)
    texts = []
    for i in range(120):
        start = rng.randrange(260)
        quote = rng.choice([" ", "\n", " \t"]).join(source[start : start + 2 + i % 39])
        parts = [prose(rng, rng.randint(0, 30)), quote, boilerplate * (i % 3 == 0)]
        texts.append(" ".join(rng.sample(parts, 3)))
    texts += ["la " * 50, "la " * 13, "la " * 12, f"{prose(rng, 20)} " * 3]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def test_retained_words_match_brute_force(spark, no_broadcasts):
    rows = make_overlapping_corpus() + make_edge_case_rows()
    expected = []
    for (id, text), duplicate_positions in zip(
        rows, find_duplicate_word_positions(rows, 13)
    ):
        retained_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in duplicate_positions
        ]
        expected.append(
            (
                id,
                retained_words,
                len(retained_words) + len(duplicate_positions),
                len(duplicate_positions),
            )
        )
    cleaned_rows = remove_repeated_spans(
        make_documents_df(spark, rows), with_counts=True
    ).collect()
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in cleaned_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("width, first_length", [(13, 4), (8, 1), (3, 4)])
def test_spans_do_not_depend_on_buckets_or_levels(spark, width, first_length):
    rows = make_overlapping_corpus()
    positions_by_doc = {id: set() for id, _ in rows}
    for span in find_repeated_spans(
        make_documents_df(spark, rows), width, first_length, 1500
    ).collect():
        positions_by_doc[span.doc_id] |= set(range(span.first, span.stop))
    assert list(positions_by_doc.values()) == find_duplicate_word_positions(rows, width)


def test_task_combines_slices_into_one_shuffle_row_per_bucket(spark, monkeypatch):
    shuffle_row_counts = []
    original_apply = GroupedData.applyInArrow

    def record_row_count(grouped, *args):
        shuffle_row_counts.append(
            sum(row["count"] for row in grouped.count().collect())
        )
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_row_count)
    # 13 MB in one task and 200 buckets. The last ten texts duplicate the first ten.
    words_expr = (
        "transform(sequence(1, 100), n -> sha2(concat(id % 1990, '-', n), 256))"
    )
    input_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    spans = collect_sorted_rows(
        find_repeated_spans(input_df, bucket_bytes=65_000), "doc_id", "first", "stop"
    )
    assert spans == [(id, 0, 100) for id in range(1990, 2000)]
    assert 200 <= max(shuffle_row_counts) < 220


def test_finds_duplicates_across_batches_within_a_task(spark):
    # Five million windows in one task. The last ten texts duplicate the first ten.
    words_expr = "transform(sequence(1, 1000), n -> string(id % 4990 * 1000 + n))"
    input_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    spans = collect_sorted_rows(
        find_repeated_spans(input_df), "doc_id", "first", "stop"
    )
    assert spans == [(id, 0, 1000) for id in range(4990, 5000)]


def test_filtering_shuffles_under_three_bytes_per_word(spark, monkeypatch):
    shuffle_bytes = []
    original_apply = GroupedData.applyInArrow

    def record_shuffle_bytes(grouped, *args):
        sizes = grouped.agg(F.sum(F.length("records"))).collect()
        shuffle_bytes.append(sum(size for _, size in sizes))
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_shuffle_bytes)
    rng = Random(2)
    texts = [prose(rng, 500) for _ in range(99)]
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, list(enumerate([*texts, texts[0]])))
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate([*texts, ""])
    )
    assert max(shuffle_bytes) < 3 * 100 * 500


def test_anchors_find_all_duplicates_with_small_vocabulary_or_long_words(spark):
    rng = Random(3)
    long_words = [f"{'x' * 40}{middle}{'x' * 40}" for middle in "ab"]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 200)))
        for vocabulary in (["a", "b"], ["a", "a\x00", "ccc"], long_words)
        for _ in range(60)
    ]
    texts += ["la " * 900, f"{'la ' * 600} end {'la ' * 12}", "la " * 700]
    rows = list(zip(rng.sample(range(500), len(texts)), texts))
    positions_by_doc = {id: set() for id, _ in rows}
    for span in find_repeated_spans(make_documents_df(spark, rows)).collect():
        positions_by_doc[span.doc_id] |= set(range(span.first, span.stop))
    assert list(positions_by_doc.values()) == find_duplicate_word_positions(rows, 13)


def test_checksum_collision_does_not_merge_distinct_windows():
    order, offsets = _group_equal_windows(
        np.array([7, 7, 7, 7, 3]), np.array([1, 2, 1, 2, 1])
    )
    assert [sorted(group) for group in np.split(order, offsets[1:-1])] == [
        [4],
        [0, 2],
        [1, 3],
    ]


def test_span_removal_preserves_other_text_and_columns(spark):
    shared_text = "a b c d e f g h i j k l m"
    rows = [
        (1, f" {shared_text}\t"),
        (2, f"x  y {shared_text}\nz\tz {shared_text} end"),
        (3, shared_text),
        (4, None),
    ]
    input_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeated_spans(input_df)
    expected_texts = [f" {shared_text}\t", "x  y\nz\tz end", "", None]
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        make_documents_df(spark, list(enumerate(expected_texts, 1)))
    )
    assert cleaned_df.columns == input_df.columns


def test_window_length_doubles_until_no_candidates_remain(spark):
    shared_text = " ".join(f"w{i}" for i in range(20))
    rows = [
        (1, f"a b {shared_text}"),
        (2, f"{shared_text} c"),
        (3, "w0 w1 w2 w3 w4 w5 w6 w7 w8 d"),
    ]
    actual = collect_sorted_rows(
        find_candidate_passages(make_documents_df(spark, rows)),
        "length",
        "doc_id",
        "first",
    )
    assert actual == [(8, 1, 2), (8, 2, 0), (8, 3, 0), (16, 1, 2), (16, 2, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_spans(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
