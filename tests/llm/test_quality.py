"""Tests for the line-level quality CRF, using brute-force enumeration and unseen documents."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallyboard.llm.quality import (
    fit_quality_model,
    forward_backward,
    filter_by_quality_score,
)
from tests.llm.corpus import make_documents_df, junk, make_edge_case_rows, prose
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def corpus(seed: int, count: int) -> list[tuple]:
    """Generate (id, text) rows in which every fourth document is low quality."""
    rng = Random(seed)
    return [
        (id, (prose if id % 4 else junk)(rng, rng.randint(20, 200)))
        for id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(id, int(id % 4 > 0)) for id in range(300)]
    labels += [(1, 1), (2, None), (None, 0), (777, 0), (9001, 0), (9009, 1), (9010, 1)]
    docs_df = make_documents_df(spark, corpus(1, 300) + make_edge_case_rows())
    return fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), sample_rows=250
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=12) * 2
    transitions = rng.normal(size=(2, 2))
    offsets = np.array([0, 5, 5, 6, 12])
    marginals = np.zeros(12)
    transition_counts = np.zeros((2, 2))
    for start, stop in pairwise(offsets):
        paths = list(product((0, 1), repeat=stop - start))
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        path_weights = np.exp(
            np.array(paths) @ emissions[start:stop] + transition_scores
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[start:stop] += probability * np.array(path)
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual = forward_backward(emissions, transitions, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_filter_drops_unseen_junk_and_preserves_prose(spark, model):
    docs_df = make_documents_df(spark, corpus(2, 200))
    assert collect_sorted_rows(
        filter_by_quality_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id % 4 > 0"))


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    rng = Random(3)
    lines = [prose(rng, 40).replace("\n", " ") for _ in range(9)]
    lines[3:6] = [line.replace(" ", "### ") for line in lines[3:6]]
    docs_df = make_documents_df(spark, [(1, "\n \n".join(lines))])
    score, labelled_lines = docs_df.select(
        model.score("text"), model.label_lines("text")
    ).first()
    assert [(row.line, row.good > 0.5) for row in labelled_lines] == [
        (x, "#" not in x) for x in lines
    ]
    weighted_mean = np.average(
        [row.good for row in labelled_lines], weights=list(map(len, lines))
    )
    assert score == pytest.approx(weighted_mean)


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, model):
    scored_rows = (
        make_documents_df(spark, make_edge_case_rows())
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert [scores[id] for id in (9001, 9002, 9003)] == [0, 0, 0] and scores[9007] > 0.5


def test_score_is_neutral_without_training_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        make_documents_df(spark, [(1, "Kato.")]).select(model.score("text")).first()[0]
        == 0.5
    )
    assert filter_by_quality_score(make_documents_df(spark, []), model).isEmpty()
