"""Tests for main-text extraction on synthetic pages with layouts not seen in training."""

from random import Random

import numpy as np
import pytest

from tallyboard.llm.blocks import infer_labels_from_markup, extract_leaf_blocks
from tallyboard.llm.extraction import fit_block_labeller
from tallyboard.llm.lstm import BidirectionalLstm
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import collect_sorted_rows

MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"

# {0} is the headline, {1} to {3} are article paragraphs, and {4} and {5} are non-article text.
LAYOUTS = {
    "semantic": f"""<html><head><title>{{0}}</title></head><body><header><h1>The Site</h1>
        <nav>{MENU}</nav></header><main><article><h1>{{0}}</h1><p>{{1}}<aside>{{4}}</aside><p>{{2}}
        <form><label>Your address</label><input><button>Go</button></form><p>{{3}}</article>
        <section id=comments><h2>Comments</h2><article><p>{{5}}</p></article></section></main>
        <footer><p>&copy; The Site</footer>""",
    "named": f"""<body class="sidebar-left">
        <div class="cookie-banner">We use cookies. <a>OK</a></div>
        <div id=topMenu>{MENU}</div><div class="wrap has-sidebar"><div class="post tag-social">
        <h2>{{0}}</h2><div class=entry-content><p>{{1}}</p><div class="ad-slot">{{4}}</div>
        <p>{{2}}</p><blockquote>{{3}}</blockquote></div></div><div class=comment-list>
        <div class=comment><p>{{5}}</p></div></div><div class=sidebar><p>{{4}}</p></div></div>
        <div class=site-footer>All rights reserved.</div>""",
    "anonymous": f"""<body><div class=x1><a href=/>The Site</a>{MENU}</div>
        <div class=x2><div class=x3>
        <h1>{{0}}</h1><p>{{1}}</p><p>{{2}}</p><p>{{3}}</p></div><div class=x4><h3>More</h3>{MENU}
        </div></div><div class=x5><a>Terms</a> | <a>Privacy</a><p>&copy; The Site</p></div>""",
    "table": f"""<body><table><tr><td>{MENU}</td>
        <td><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}</td></tr>
        </table><div><a>Imprint</a></div>""",
    "wrapped": f"""<form id=page><div class=content-sidebar-wrap><nav>{MENU}</nav><article>
        <h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}</article><aside><p>{{4}}</aside></div></form>""",
    "bare": "<h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p>",
}


def make_pages_df(spark, html_pages: list[str | None]):
    pages_df = spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )
    return with_conflicting_columns(pages_df.coalesce(2)).selectExpr(
        "*", "'extra' AS text"
    )


def collect_extracted_texts(spark, labeller, html_pages: list[str | None]) -> list[str]:
    texts_df = make_pages_df(spark, html_pages).select(
        "page_id", labeller.main_text("html")
    )
    return [text for _, text in collect_sorted_rows(texts_df)]


def generate_page_parts(rng: Random) -> list[str]:
    lengths = [6, *(rng.randint(15, 80) for _ in range(5))]
    return [prose(rng, length).replace("\n", " ") for length in lengths]


@pytest.fixture(scope="module")
def labeller(spark):
    rng = Random(1)
    layout = f"<nav>{MENU}</nav><article><h1>{{0}}</h1><p>{{1}}<p>{{2}}</article><footer>{{4}}"
    train_pages = [layout.format(*generate_page_parts(rng)) for _ in range(40)]
    return fit_block_labeller(
        make_pages_df(spark, [*train_pages, train_pages[0], None, ""])
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, labeller, layout):
    rng = Random(layout)
    page_parts = [generate_page_parts(rng) for _ in range(30)]
    actual = collect_extracted_texts(
        spark, labeller, [LAYOUTS[layout].format(*texts) for texts in page_parts]
    )
    assert actual == ["\n".join(texts[:4]) for texts in page_parts]


def test_handles_edge_case_pages_without_truncation(spark, labeller):
    rng = Random(2)
    paragraphs = [prose(rng, rng.randint(1, 9)).replace("\n", " ") for _ in range(4000)]
    html_pages = [None, "", "<script>a</script>", f"<nav>{MENU}</nav>"]
    html_pages += ["<article><p>" + "<p>".join(paragraphs)] * 2 + [
        "<div>" * 5000 + "<article><p>Deep down."
    ]
    expected = ["", "", "", "", *["\n".join(paragraphs)] * 2, "Deep down."]
    assert collect_extracted_texts(spark, labeller, html_pages) == expected


def test_fits_model_on_empty_input(spark):
    assert (
        collect_extracted_texts(
            spark,
            fit_block_labeller(make_pages_df(spark, []), layouts=40, epochs=1),
            [],
        )
        == []
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p> a &amp;lt; b&#233;\n\t<b>c</b>d&nbsp;e </p>", ["a &lt; bé cd e"]),
        ("<p><b>open<br><p>next</b></i></div>", ["open", "next"]),
        ("one<br>line<br> <br/>two", ["one line", "two"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->a<![x]>b', ["ab"]),
        ("<div>a<p>b</p>c<ul><li>d<li>e</ul></div>", ["a", "b", "c", "d", "e"]),
        (
            '<p hidden>no<p>yes<span style="display: none">no</span><svg><text>no</svg>',
            ["yes"],
        ),
        ("<p>1 < 2 & 3 > 2", ["1 < 2 & 3 > 2"]),
    ],
)
def test_splits_html_into_clean_text_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_infers_labels_only_for_pages_with_main_article_markup():
    page = "<p>a<article><header><h1>b</h1>c</header><p>d<div class=post-share>e</div></article>"
    assert infer_labels_from_markup(extract_leaf_blocks(page)) == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert infer_labels_from_markup(extract_leaf_blocks("<div><p>a</div>")) is None
    assert (
        infer_labels_from_markup(
            extract_leaf_blocks("<p>The story itself.<article>A teaser.</article>")
        )
        is None
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = BidirectionalLstm(5, 3, rng, np.float64)
    inputs = rng.normal(size=(9, 5))
    labels = rng.random(9) < 0.5
    offsets = np.array([0, 2, 2, 8, 9])

    def compute_loss() -> float:
        logits = network.logits(inputs, offsets)
        return np.sum(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(
        network.weights, network.gradients(inputs, offsets, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )
            weights[index] -= 1e-7


def test_lstm_context_is_bidirectional_and_limited_to_page():
    rng = np.random.default_rng(4)
    network = BidirectionalLstm(5, 3, rng, np.float64)
    inputs = rng.normal(size=(9, 5))
    base_logits = network.logits(inputs, np.array([0, 2, 7, 9]))
    inputs[4] += 1
    changed = network.logits(inputs, np.array([0, 2, 7, 9])) != base_logits
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5, 6]
