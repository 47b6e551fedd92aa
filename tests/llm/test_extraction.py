"""Test main text extraction on sample pages and on layouts that the extractor was not trained on."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.boosting import BoostedTrees
from smeltery.llm.extraction import (
    decode,
    default_extractor,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from smeltery.llm.html_tree import parse_pages
from smeltery.llm.node_features import node_features
from smeltery.llm.page_layouts import composed_page
from smeltery.llm.queries import page_texts
from smeltery.runtime import create_literal_df
from tests.llm.support import supplied, with_conflicting_columns
from tests.support import to_multiset, get_data_folder

# The article, reader comments and page layouts are synthetic.
TITLE = "Why the ferry runs late"
PARAGRAPHS = [
    "The morning ferry has left after its time on most days this winter, and the company blames the tide.",
    "Pilots tell another story. They say that the new ramp takes twice as long to lower as the old one did.",
    "Repairs are due in May.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
READER_COMMENT = "I have taken this boat for thirty years and it has never once been on time, whatever they may say about ramps."
NAV_LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "Sport", "Weather")
)
MALFORMED_HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<![",
    "<!--",
    "&#",
    "x",
    "td",
    "<li>",
    "<a ",
    '"',
    "=",
    "9" * 5000,
    ";",
]

LAYOUTS = {
    "semantic": f"""<header><a href=/>The Harbour Post</a><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}
        </article><section id=comments><h2>2 comments</h2><article><p>{READER_COMMENT}</article><article><p>{READER_COMMENT}
        </article></section></main><aside><h3>About us</h3><p>{READER_COMMENT}</aside><footer>All rights reserved</footer>""",
    "class names": f"""<div id=cookieBanner>We use cookies to measure how this site is used. <button>Fine</button></div>
        <div class=top-menu><ul>{NAV_LINKS}</ul></div><div class="wrap has-sidebar"><div class=post>{ARTICLE_HTML}</div>
        <div class=sidebar><p>{READER_COMMENT}</div></div><div class=comment-list><div class=comment-content>{READER_COMMENT}</div>
        </div><div class=site-footer>Imprint and terms of use</div>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><p>{PARAGRAPHS[0]}<div class=ad>Boots at half
        price, this week only</div><p>{PARAGRAPHS[1]}<form><p>Get our letter every day<input></form><p>{PARAGRAPHS[2]}
        <div class=share><a href=#>Mail</a> <a href=#>Print</a></div><div class=comments><p>{READER_COMMENT}</div>
        </article>""",
    "no hints": f"""<div><ul>{NAV_LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS}</ul></div></div>
        <div>Copyright 2024 <a href=#>Contact</a></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td colspan=2 class=footer>Last changed in May</table>",
    "inside a form": f"<body><form id=page><nav><ul>{NAV_LINKS}</ul></nav><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert predict_main_texts([LAYOUTS[layout]], default_extractor()) == [
        "\n".join([TITLE, *PARAGRAPHS])
    ]


def test_extraction_accuracy_on_held_out_synthetic_pages():
    pages, expected_texts = zip(*map(composed_page, range(10_000, 10_200)), strict=True)
    actual, expected = (
        {*"\n".join(texts).split("\n")}
        for texts in (predict_main_texts(pages, default_extractor()), expected_texts)
    )
    assert sum(map(len, actual & expected)) > 0.97 * sum(map(len, actual | expected))


def test_extracts_article_from_every_sample_page(spark):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|br|h1)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = supplied("sf0.01", "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(page_texts(spark, get_data_folder("sf0.01"))) == to_multiset(
        expected
    )


def test_parser_unescapes_and_normalizes_visible_text():
    page = """<title>no</title><script>var p = "</p>no";</script><style>p {}</style><!-- no --><p> a \n\t b&amp;c&#233;
        <b>bo</b>ld<br>next<p hidden>no<p style="display: none">no</p><svg><text>no</text></svg>
        <ul><li>x<li>y &lt;</ul>z"""
    assert [node.text for node in parse_pages([page]) if node.text] == [
        "a b&cé bold",
        "next",
        "x",
        "y <",
        "z",
    ]


@given(
    st.lists(
        st.sampled_from(["<div>", "</div>", "<p>", "text<br>", "</p>"]), max_size=9
    ),
    st.randoms(),
)
@settings(deadline=None)
def test_decode_finds_optimal_consistent_labels(fragments, rng):
    nodes = parse_pages(["".join(fragments)])
    log_odds = np.array([rng.uniform(-3, 3) for _ in nodes])

    def is_consistent(labels):
        parents = {
            node.parent
            for node, is_selected in zip(nodes, labels, strict=True)
            if is_selected and node.depth
        }
        return parents == {
            index for index, node in enumerate(nodes) if labels[index] and not node.text
        }

    best_score = max(
        log_odds @ labels
        for labels in product([False, True], repeat=len(nodes))
        if is_consistent(labels)
    )
    assert is_consistent(decode(nodes, log_odds)) and log_odds @ decode(
        nodes, log_odds
    ) == pytest.approx(best_score)


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
@settings(deadline=None)
def test_extractor_handles_malformed_html(fragments):
    assert len(predict_main_texts(["".join(fragments)], default_extractor())) == 1


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.3)
    model = BoostedTrees.fit(features[:3000], labels[:3000])
    assert ((model.log_odds(features[3000:]) > 0) == labels[3000:]).mean() > 0.95


def test_extractor_learns_from_custom_labels(spark):
    labelled_df = create_literal_df(
        spark,
        [(LAYOUTS["semantic"], READER_COMMENT)] * 30 + [(None, None)],
        "html string, text string",
    )
    assert set(
        predict_main_texts([LAYOUTS["semantic"]], train_extractor(labelled_df))[
            0
        ].split("\n")
    ) == {READER_COMMENT}
    assert train_extractor(labelled_df.limit(0)) is default_extractor()


def test_duplicate_pages_do_not_skew_training_sample(spark):
    def train_and_score(examples):
        model = train_extractor(
            create_literal_df(spark, examples, "html string, text string"),
            training_pages=12,
        )
        return model.log_odds(node_features(parse_pages([ARTICLE_HTML]))).tolist()

    pages = [composed_page(seed) for seed in range(20)]
    assert train_and_score(pages + pages[:10] * 30) == train_and_score(pages)


def test_returns_one_row_per_edge_case_page(spark):
    long_page = f"<article>{BODY * 6000}</article>"
    deep_page = f"{'<div>' * 5000}<article>{ARTICLE_HTML}"
    article_text = "\n".join([TITLE, *PARAGRAPHS])
    cases = [
        (None, ""),
        ("", ""),
        (long_page, "\n".join(PARAGRAPHS * 6000)),
        (deep_page, article_text),
        *[(ARTICLE_HTML, article_text)] * 2,
    ]
    cases_df = create_literal_df(
        spark,
        [(*case, "old") for case in cases],
        "html string, wanted string, text string",
    )
    pages_df = with_conflicting_columns(cases_df)
    extracted_df = extract_main_text(pages_df, default_extractor())
    assert [row.text == row.wanted for row in extracted_df.collect()] == [True] * len(
        cases
    )
    assert extracted_df.columns == pages_df.columns
