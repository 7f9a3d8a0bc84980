"""Tests for language identification, using naive n-gram counts and unseen texts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyboard.llm.language import (
    fit_temperature,
    fit_language_model,
    fit_ftrl,
    filter_by_language_score,
    ngram_counts,
)
from tests.llm.corpus import SYLLABLES, make_documents_df, make_edge_case_rows, prose
from tests.support import collect_sorted_rows

LETTERLESS_DOC_IDS = {9001, 9002, 9003, 9004}


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    langs = rng.choices(list(SYLLABLES), [20, 5, 1], k=count)
    return [
        (id, prose(rng, rng.randint(8, 60), lang), lang)
        for id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        generate_labelled_rows(1, 900)
        + make_edge_case_rows()
        + [(1, None, "aa"), (2, "42", "zz")]
    )
    return fit_language_model(make_documents_df(spark, rows), sample_rows=150)


def collect_predictions(spark, model, rows) -> list[tuple]:
    predictions_df = make_documents_df(spark, rows).select(
        "doc_id", model.predict("text").alias("guess")
    )
    return collect_sorted_rows(predictions_df, "doc_id", "guess.*")


def test_classifies_unseen_texts_including_rare_language(spark, model):
    rows = generate_labelled_rows(2, 300)
    predictions = collect_predictions(spark, model, rows)
    assert model.languages == ["aa", "bb", "cc"]
    assert [lang for _, lang, _ in predictions] == [lang for *_, lang in rows]
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_mixed_text_gets_dominant_language_with_lower_confidence(spark, model):
    rng = Random(3)
    prefix = prose(rng, 2000, "aa")
    rows = [(0, f"{prefix} {prose(rng, 90_000, 'bb')}"), (1, prose(rng, 500, "bb"))]
    (_, dominant_lang, mixed_score), (_, _, pure_score) = collect_predictions(
        spark, model, rows
    )
    assert dominant_lang == "bb" and mixed_score < pure_score


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(spark, model, make_edge_case_rows())
    assert len(predictions) == len(make_edge_case_rows())
    assert {
        id for id, *prediction in predictions if prediction == ["und", 0]
    } == LETTERLESS_DOC_IDS | {None}


def test_filter_drops_unknown_scripts_and_preserves_valid_rows(spark, model):
    valid_rows = generate_labelled_rows(4, 20)
    docs_df = make_documents_df(
        spark,
        [*valid_rows, valid_rows[0], (50, "日本語の文章"), (51, None), (52, "1 2")],
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 50"))


@pytest.mark.parametrize("rows", [[], [(1, "Kato nima")]])
def test_predicts_undetermined_without_training_labels(spark, rows):
    model = fit_language_model(make_documents_df(spark, rows))
    assert collect_predictions(spark, model, rows) == [(1, "und", 0)] * len(rows)
    assert filter_by_language_score(
        make_documents_df(spark, [*rows, (2, "7")]), model
    ).count() == len(rows)


def test_ngram_counts_match_naive_implementation():
    texts = ["Abab, ÄB!", "", "17", "b a"]
    counts = ngram_counts(pa.array(texts))
    for row_index, text in enumerate(texts):
        normalized = f" {re.sub('[^a-zä]', ' ', text.lower())} "
        ngrams = [
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        ]
        expected = Counter(
            ngram for ngram in ngrams if ngram.strip() and "  " not in ngram
        )
        assert sorted(counts.take(np.array([row_index])).values) == sorted(
            expected.values()
        )


def test_document_frequencies_include_unsampled_rows(spark):
    rows = [(id, "a" if id < 30 else "b", "aa") for id in range(99)]
    idf = fit_language_model(make_documents_df(spark, rows), sample_rows=1).idf
    assert idf[ngram_counts(pa.array(["a"])).features] == pytest.approx(
        1 + np.log(100 / 31)
    )


def test_stronger_l1_penalty_increases_sparsity():
    _, texts, langs = zip(*generate_labelled_rows(5, 100))
    vectors = ngram_counts(pa.array(texts)).tf_idf(np.ones(1 << 18))
    labels = np.unique(langs, return_inverse=True)[1]
    feature_counts = [len(fit_ftrl(vectors, labels, l1, 0.1)[0]) for l1 in (0, 0.5, 5)]
    assert (
        feature_counts[0]
        == len(set(vectors.features))
        > feature_counts[1]
        > feature_counts[2]
        > 0
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(6)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
