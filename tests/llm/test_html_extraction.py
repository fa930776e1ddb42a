from __future__ import annotations

import html
import re

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.decision_tree import Split, fit_tree
from orderloom.llm.html_blocks import extract_text_blocks
from orderloom.llm.html_examples import example_page, generate_example_pages
from orderloom.llm.html_extraction import extract_main_text, train_block_tree
from orderloom.sources.feeds import read_input
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import get_data_dir

FIRST = prose(1, 60)
SECOND = prose(2, 80)
CHATTER = prose(3, 25)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/c'>Contact</a></ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\nShort.\n{SECOND}"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><div>{CHATTER}</div><article>{ARTICLE_HTML}</article><aside>{CHATTER}",
    f"<article>{ARTICLE_HTML}<div class='ad-box'>{CHATTER}</div><form>{CHATTER}</form><div id=comments><article>{CHATTER}",
    f"<body class=sidebar><form><div class='has-sidebar'><div class=entry-content>{ARTICLE_HTML}</div><div>{CHATTER}</div>",
    f"<main><article><header><h1>The title</h1>by someone</header><p>{FIRST}<p>Short.<p>{SECOND}</article></main>",
    f"<div>{MENU}</div><div>{CHATTER}</div><div>{ARTICLE_HTML}</div><div>{MENU}</div><div>All rights reserved</div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{MENU}</table>",
    f"{MENU}{ARTICLE_HTML}{MENU}All rights reserved",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def extract_texts(spark, tree, pages: list[str | None]) -> list[str]:
    pages_df = with_extra_columns(
        make_documents(spark, pages).withColumnRenamed("text", "html"), "text", "blocks"
    )
    return collect_by_doc_id(extract_main_text(pages_df, tree), "text")


def tree_features(tree) -> set[str]:
    return (
        {tree.feature, *tree_features(tree.low), *tree_features(tree.high)}
        if isinstance(tree, Split)
        else set()
    )


def test_extracts_article_from_each_layout(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_tree_uses_adjacent_block_features_and_generalizes(spark, tree):
    assert {"previous_link_density", "next_link_density", "next_words"} & tree_features(
        tree
    )
    pages, expected_texts = zip(*map(example_page, range(1000, 1200)))
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in (extract_texts(spark, tree, pages), expected_texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.97


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt;\n\t b&nbsp;&#233;&#x1F600;</p>", ["a &lt; b é😀"]),
        ("un<b>bro</b>ken<br>1 < 2 <!-- <p>no -->yes", ["unbroken", "1 < 2 yes"]),
        (
            "<script>'</p>'</script><STYLE>p{}</STYLE><title>t</title><p title='a>b'>c",
            ["c"],
        ),
        (
            "<div hidden><p>a</div><p>b <svg><path/><text>no</text></svg>c<button>no</button>",
            ["b c"],
        ),
        ("<![bogus]><?xml?>a</nothing></p><p>b<script>never closed", ["a", "b"]),
        ("&#" + "9" * 5000 + ";<p a='", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_strips_markup_and_decodes_entities(page, blocks):
    assert [block[0] for block in extract_text_blocks(page)] == blocks


def test_handles_null_empty_duplicate_and_long_pages(spark, tree):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    texts = extract_texts(
        spark, tree, [None, "", "<nav>Home</nav>", LAYOUTS[0], LAYOUTS[0], long_page]
    )
    assert texts == ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n".join([FIRST] * 5000)]
    assert extract_texts(spark, tree, []) == []


def test_tree_without_training_data_keeps_all_blocks(spark):
    assert extract_texts(
        spark, train_block_tree(generate_example_pages(spark, 0)), ["<nav>a</nav>b"]
    ) == ["a\nb"]


def test_tree_splits_at_midpoint_between_classes():
    features = {"noise": np.array([1, 2, 1, 2]), "size": np.array([1, 2, 4, 9])}
    assert fit_tree(features, np.array([False, False, True, True]), 3, 1) == Split(
        "size", 3.0, False, True
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    data_dir = get_data_dir("sf0.01")
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_input(spark, data_dir, "pages").collect()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.extract_page_texts(spark, data_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}
