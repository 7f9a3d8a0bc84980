"""Tests for the full-table queries on the sample corpus: SQL parity and held-out accuracy."""

import re
from html import unescape

import pytest

from tallyboard import crosscheck
from tallyboard.llm import queries
from tests.support import assert_same_table, query, collect_sorted_rows


@pytest.mark.parametrize(
    "name", ["highest_inner_products", "repeated_passages_removed"]
)
def test_query_matches_reference_sql(spark, sample, name):
    actual = getattr(queries, name)(spark, sample).toArrow()
    assert_same_table(actual, query(sample, crosscheck.build_relation_sql(name)))


@pytest.mark.parametrize(
    "classify, table, right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy_is_at_least_99_percent(
    spark, sample, classify, table, right
):
    predictions_df = classify(spark, sample).join(
        queries.read_table(spark, sample, table), "doc_id"
    )
    assert (
        predictions_df.filter("held_out").selectExpr(f"avg(int({right}))").first()[0]
        >= 0.99
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample):
    exact_knn_sql = """SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q JOIN embeddings c
        ON q.vec_id <> c.vec_id AND q.vec_id % 100 = 0 QUALIFY row_number()
        OVER (PARTITION BY query_id ORDER BY list_distance(q.embedding, c.embedding)) <= 10"""
    expected = set(zip(*query(sample, exact_knn_sql).to_pydict().values()))
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, sample), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_extracts_article_text_from_every_page(spark, sample):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_sorted_rows(queries.read_table(spark, sample, "pages"))
    expected = [
        (id, url, extract_article(html), len(extract_article(html)))
        for id, url, html in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample)) == expected
