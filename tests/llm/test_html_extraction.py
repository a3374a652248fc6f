from __future__ import annotations

import html
import re
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from siteseer.llm.arrays import lengths_to_offsets
from siteseer.llm.bilstm import BiLstm
from siteseer.llm.html_blocks import leaf_blocks
from siteseer.llm.html_examples import SyntheticPageGenerator
from siteseer.llm.html_extraction import BlockLabeller
from siteseer.llm.queries import page_main_texts
from siteseer.llm.tables import read_table
from siteseer.session import create_local_df
from tests.llm.support import prose, collect_records, read_sample_table

PAGES_SCHEMA = "page_id long, html string"
MENU = "<ul>" + '<li><a href="/x">Some page</a>' * 5 + "</ul>"
# Synthetic layouts, none of which appear in the labeller's training data.
LAYOUTS = [
    '<header><h2>Site</h2></header><div id="cookie-notice">{other}</div><main><article>{article}</article>'
    '<section id="comments"><article><p>{other}</p></article></section></main><aside><p>{other}</p></aside>',
    '<div class="topbar">{menu}</div><div class="wrap has-sidebar"><div class="post-body">{article}'
    '<div class="sponsored">{other}</div></div><div class="sideBar">{other}</div></div><form><p>{other}</form>',
    '<table><tr><td class="menu">{menu}<td id="content">{article}<tr><td class="footer">{other}</table>',
    '<div class="q1">{menu}</div><div class="q2">{article}</div><div class="q3">{menu}</div><div>&copy; Site</div>',
]


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return BlockLabeller.fit(read_table(spark, str(data_dir / "sf0.01"), "pages"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(rng.normal(0, 0.5, weights.shape) for weights in BiLstm.initial(3, 2, rng))
    )
    offsets = lengths_to_offsets([2, 0, 5, 1, 5])
    inputs = rng.normal(size=(13, 3))
    labels = rng.integers(0, 2, 13)

    def compute_loss() -> float:
        return np.logaddexp(
            0, network.log_odds(network.embed(inputs), offsets) * (1 - 2 * labels)
        ).mean()

    for weights, gradient in zip(
        network, network.gradients(inputs, offsets, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_context_is_bidirectional_and_isolated_per_page():
    rng = np.random.default_rng(0)
    network = BiLstm.initial(3, 4, rng)
    offsets = lengths_to_offsets([3, 5])
    embeddings = rng.normal(size=(8, 4))
    base_logits = network.log_odds(embeddings, offsets)
    embeddings[5] += 1
    assert (network.log_odds(embeddings, offsets) != base_logits).tolist() == [
        False
    ] * 3 + [True] * 5


def test_blocks_contain_visible_text_and_ancestor_path():
    page = (
        '<title>t</title><script>"</p>"</script><div class="adSlot">x<!-- y --></div><p>a<b>b</b>&amp;&#233;\n c<br>d'
        '<span hidden>e</span><p class="ad">f<p>g</div></p><div style="display: none"><p>h</div>1 < 2'
    )
    blocks = leaf_blocks(page)
    assert [block.text for block in blocks] == ["x", "ab&é c d", "f", "g", "1 < 2"]
    assert [sorted(block.path) for block in blocks] == [
        [".ad", ".slot", "div"],
        ["p"],
        [".ad", "p"],
        ["p"],
        [],
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        # Synthetic examples of malformed and unusual markup.
        ("<p>a<![if mso]>b<![unknown x]>c<?php d ?>e", ["abce"]),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
            ["\ufffd A \ufffd"],
            id="long references",
        ),
        ("<p>a<!-->b<!-- <p>c -->d<!-- never closed <p>e", ["abd"]),
        ("<P TITLE='1 > 0' data-x=it's>a</P >b<a href=\"cut off", ["a", "b"]),
        ("<script>if (a<b) x = '</scripts>'</SCRIPT >a<style>p {", ["a"]),
        ("<svg/>a<iframe src=x />b<span hidden title=/x/>c</span>d", ["abd"]),
        ("a<span hidden><span>b</span>c</span>d", ["ad"]),
        ("a <span class=ad><span>b</span>c</span> d", ["a bc d"]),
        (
            '<p>We use a <span class="search-hit">binary</span> tree',
            ["We use a binary tree"],
        ),
        ('<p><b class="search-hit">Binary</b>, then trees', ["Binary, then trees"]),
        (
            "<p>a</p><a class=share>b</a> <a class=share><span>c</span></a><p>d",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_parses_malformed_and_nested_markup(page, expected):
    assert [block.text for block in leaf_blocks(page)] == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'![]-&#;? \0x9",
                "<p",
                "<li>",
                "</p>",
                "<b hidden>",
                "</b>",
                "<script>",
            ]
        )
    )
)
def test_parses_arbitrary_markup_without_error(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        '<a x="',
        "<",
        "</",
        "<![",
        "&#",
        " ",
        "x = ",
        "<b hidden>",
        "</div>",
    ],
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.process_time()
    for prefix in ("", "<p "):
        leaf_blocks(prefix + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_synthetic_pages_have_one_label_per_block():
    generator = SyntheticPageGenerator(["a < b & c", "word"], seed=0)
    assert all(
        len(blocks) == len(labels)
        for blocks, labels in (generator.example() for _ in range(300))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_layouts(labeller, layout):
    rng = Random(0)
    articles = [
        [prose(rng, 6), *(prose(rng, rng.randint(2, 90)) for _ in range(n))]
        for n in range(1, 41)
    ]
    bodies = (
        f"<h1>{title}</h1>" + "".join(f"<p>{line}</p>" for line in lines)
        for title, *lines in articles
    )
    extracted = labeller.main_texts(
        [
            layout.format(article=body, menu=MENU, other=prose(rng, 40))
            for body in bodies
        ]
    )
    assert (
        np.mean(
            [
                text == " ".join(lines)
                for text, lines in zip(extracted.to_pylist(), articles, strict=True)
            ]
        )
        >= 0.95
    )


def test_excludes_comment_sections_when_wrapper_has_many_classes(labeller):
    rng = Random(1)
    class_names = " ".join(
        f"zz{first}{second}"
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    )
    articles = [[prose(rng, 40) for _ in range(3)] for _ in range(20)]
    pages = [
        LAYOUTS[0].format(article="<p>" + "<p>".join(lines), other=prose(rng, 40))
        for lines in articles
    ]
    extracted = labeller.main_texts(
        [f'<div class="{class_names}">{page}</div>' for page in pages]
    )
    assert extracted.to_pylist() == list(map(" ".join, articles))


def test_extract_handles_edge_case_pages(spark, labeller):
    lines = [prose(Random(i), 12) + " 😀" for i in range(9000)]
    long_page = "<article><p>" + "<p>".join(lines)
    rows = [
        (0, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav>"),
        (3, "<div>" * 5000),
        (None, long_page),
        (None, long_page),
    ]
    pages = create_local_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"text": lit(1), "n_chars": lit("x")}
    )
    extracted = collect_records(labeller.extract(pages), "page_id")
    assert [row["text"] for row in extracted] == [
        "",
        "",
        "",
        "",
        " ".join(lines),
        " ".join(lines),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in extracted)


def test_fit_and_extract_handle_empty_table(spark):
    pages = create_local_df(spark, [], PAGES_SCHEMA)
    assert (
        collect_records(
            BlockLabeller.fit(pages, shuffled_pages=20, epochs=1).extract(pages)
        )
        == []
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_table(data_dir, "pages", "sf0.1")
    }
    assert {
        row["page_id"]: row["text"]
        for row in collect_records(page_main_texts(spark, str(data_dir / "sf0.1")))
    } == expected
