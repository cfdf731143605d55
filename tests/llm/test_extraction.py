"""Tests for HTML block parsing, the BiLSTM and main text extraction. All pages are synthetic."""

import numpy as np
import pytest

from millrace.llm.extraction import lstm
from millrace.llm.extraction.blocks import page_blocks
from millrace.llm.extraction.examples import SyntheticPageGenerator, weak_labels
from millrace.llm.extraction.features import block_features
from millrace.llm.extraction.main_text import (
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from tests.builders import frame, sort_rows, collect_sorted_rows
from tests.llm.builders import TextGenerator, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
TEXT_GENERATOR = TextGenerator()
FIRST, SECOND, OTHER = (f"{TEXT_GENERATOR.text(size)}." for size in (60, 45, 50))
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\nShort.\n{SECOND}"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{OTHER}</article></section></main>"
    f"<aside><p>{OTHER}</aside><footer>&copy; Site</footer>",
    "named": f"<div class='cookie-notice'><p>{OTHER}</div><div id=topMenu>{MENU_HTML}</div>"
    f"<div class='post has-sidebar'>{ARTICLE_HTML}</div><div class=sidebar><p>{OTHER}</div>",
    "furniture inside": f"<article><header><h1>The title</h1></header><p>{FIRST}</p>"
    f"<div class=ad>{OTHER}</div><p>Short.<form><p>Subscribe now.</p></form><p>{SECOND}"
    f"<div class=comments><p>{OTHER}</div></article>",
    "wrapped": f"<form><nav>{MENU_HTML}</nav><div id=content>{ARTICLE_HTML}<aside>{OTHER}</aside></div></form>",
    "unmarked": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>&copy; Site</div>",
    "bare": ARTICLE_HTML,
}


def pages(spark, rows):
    return with_clashing_columns(frame(spark, rows, PAGE_SCHEMA))


@pytest.fixture(scope="module")
def labeller(spark):
    semantic_pages = [
        f"<nav>{MENU_HTML}</nav><article><p>{TEXT_GENERATOR.text(40 + n)}.</article>"
        for n in range(30)
    ]
    rows = [
        (None, None, html)
        for html in [*semantic_pages, *semantic_pages, None, "", "no markup"]
    ]
    return train_labeller(pages(spark, rows), max_pages=20)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\te</p><P>f", ["a bc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F33F; &copy &bogus; a&nbsp;b",
            ["<p> &amp; 🌿 © &bogus; a b"],
        ),
        (
            "<script>x='</p><p>'</script>a<style>p{}</style><!-- <p>b -->c<title>t</title>",
            ["ac"],
        ),
        ("<a title='>' href=\"a>b\">link</a> 1 < 2 <3", ["link 1 < 2 <3"]),
        (
            "<p hidden>a</p><p style='DISPLAY: none'>b<p>c<button>d</button><svg/>e",
            ["ce"],
        ),
        ("</div></p>a<div><span>b</div>c<p class='cut", ["a", "b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed <p>b", ["a"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="huge reference"),
        pytest.param(
            "<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"], id="deep nesting"
        ),
    ],
)
def test_page_blocks_extracts_visible_text(html, expected):
    assert [block.text for block in page_blocks(html)] == expected


def test_weak_labels_leave_ambiguous_blocks_unlabelled():
    assert weak_labels(page_blocks("<nav>a</nav>b<article>c<aside>d</aside>")) == [
        0,
        0,
        1,
        0,
    ]
    assert weak_labels(page_blocks("<nav>a</nav>b")) == [0, lstm.UNLABELLED]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = lstm.BiLstm.untrained(3, 2, rng).weights
    network = lstm.BiLstm(
        {
            name: rng.normal(size=weight.shape)
            for name, weight in initial_weights.items()
        }
    )
    features = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 4, 1])
    labels = np.array([1, 0, lstm.UNLABELLED, 1, 1, 0, 0, 1])

    def compute_loss():
        logits = network.logits(features, lengths)
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            ), name


def test_network_learns_bidirectional_context():
    rng = np.random.default_rng(0)

    def make_span_example():
        start, end = sorted(rng.choice(16, 2, replace=False))
        features = np.zeros((16, 2), np.float32)
        features[start, 0] = features[end, 1] = 1
        return features, ((start <= np.arange(16)) & (np.arange(16) <= end)).astype(int)

    def make_single_marker_example():
        features, _ = make_span_example()
        features[:, rng.integers(2)] = 0
        return features, np.zeros(16, int)

    examples = [
        make_example()
        for make_example in (make_span_example, make_single_marker_example) * 150
    ]
    network = lstm.fit(examples[:200], width=8)
    features, labels = map(np.concatenate, zip(*examples[200:]))
    assert np.mean((network.logits(features, np.full(100, 16)) > 0) == labels) > 0.99


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert predict_main_texts([LAYOUTS[layout]], labeller) == [ARTICLE_TEXT]


def test_labeller_outperforms_weak_labels_on_held_out_layouts(labeller):
    page_generator = SyntheticPageGenerator(
        [f"{TextGenerator(5).text(size)}." for size in range(20, 90)], seed=99
    )
    blocks, labels = zip(*(page_generator.page() for _ in range(150)))
    predicted = (
        labeller.logits(block_features(blocks), np.array([*map(len, blocks)])) > 0
    )
    markup_baseline = np.concatenate([weak_labels(page) for page in blocks]) != 0
    accuracy = np.mean(predicted == np.concatenate(labels))
    assert (
        accuracy > 0.95
        and accuracy > np.mean(markup_baseline == np.concatenate(labels)) + 0.1
    )


def test_extracts_untruncated_main_text_for_every_row(spark, labeller):
    long_html = (
        f"<article>{f'<p>{FIRST}' * 3000}<p>The end.</article><footer>Bye</footer>"
    )
    rows = [
        (1, "u", ARTICLE_HTML),
        (1, "u", ARTICLE_HTML),
        (None, None, None),
        (2, "", ""),
        (3, "v", long_html),
    ]
    texts = [ARTICLE_TEXT, ARTICLE_TEXT, "", "", f"{FIRST}\n" * 3000 + "The end."]
    expected = sort_rows((*row[:2], text) for row, text in zip(rows, texts))
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows), labeller)) == expected
    )


def test_empty_input_trains_on_synthetic_layouts_only(spark):
    labeller = train_labeller(pages(spark, []), layouts=150)
    assert predict_main_texts([LAYOUTS["semantic"]], labeller) == [ARTICLE_TEXT]
    assert extract_main_text(pages(spark, []), labeller).collect() == []
