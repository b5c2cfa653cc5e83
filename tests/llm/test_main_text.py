"""Tests for article extraction on held-out sample pages and synthetic pages with other layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketpanel.llm.corpus import read_table
from marketpanel.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    build_weak_labels,
)
from tests.llm.support import prose, with_clashing_columns
from tests.support import make_dataframe, collect_sorted_rows

ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 300)
LINKS = "<ul>" + "<li><a href='/x?a>b'>Some page</a></li>" * 6 + "</ul>"
LAYOUTS = {
    f"""<body class="has-sidebar"><header><h1>Site</h1>{LINKS}</header>
    <div id="cookie-notice"><p>{prose(4, 30)}</p></div>
    <main><article><header><h1>Caf&eacute; &amp;\n tea</h1></header><p>{ONE}</p>
    <aside><p>{prose(5, 20)}</p></aside><div class="ad-slot">Buy now</div><!-- <p>old</p> -->
    <script>write("<p>no</p>")</script><p>{TWO} un<b>broken</b><br>line &lt;p&gt;
    <ul><li>first<li>second</ul></article>
    <section class="comments"><article><p>{OTHER}</p></article><form>Say</form></section></main>
    <footer><p>{prose(6, 25)}</p></footer>""": [
        "Café & tea",
        ONE,
        f"{TWO} unbroken line <p>",
        "first",
        "second",
    ],
    f"<DIV>{LINKS}</DIV><DIV><H2>Title</H2><P>{ONE}<P>{TWO}</DIV><DIV>{LINKS}</DIV>": [
        "Title",
        ONE,
        TWO,
    ],
    f"<table><tr><td>{LINKS}<td>{ONE}<br>\n<br>{TWO}</table>": [ONE, TWO],
    "<div>" * 20_000 + f"<p>{prose(7, 100_000)}": [prose(7, 100_000)],
    f"<form><nav>{LINKS}</nav><h1>Title</h1><p>{ONE}</p></form>": ["Title", ONE],
    f"<div class='ad'><p>{ONE}</p></div>": [],
    "1 < 2 and no markup": ["1 < 2 and no markup"],
    f"<p>{ONE}<script>never closed": [ONE],
    f"<nav>{LINKS}</nav>": [],
    "": [],
    None: [],
}


def pages(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def weights(spark, market_dir):
    train_pages = read_table(spark, market_dir, "pages").filter(
        F.col("page_id") % 2 == 0
    )
    return fit_weights(build_weak_labels(train_pages))


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight < 0) == feature.startswith("<") for feature, weight in weights.items()
    )
    assert weights["<li> clutter"] < 100 * weights["<p> prose"]


def test_extracts_held_out_pages_without_article_tags(spark, market_dir, weights):
    held_out_pages = read_table(spark, market_dir, "pages").filter(
        F.col("page_id") % 2 == 1
    )
    untagged_pages = held_out_pages.withColumn(
        "html", F.regexp_replace("html", "article>", "div>")
    )
    texts = dict(
        collect_sorted_rows(
            extract_main_text(untagged_pages, weights), "page_id", "text"
        )
    )
    for page_id, page in collect_sorted_rows(held_out_pages, "page_id", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        ]
        assert texts[page_id] == "\n\n".join(blocks)


def test_handles_other_layouts_and_edge_case_pages(spark, weights):
    rows = [
        (None, None, None),
        (None, None, None),
        *((i, "u", page) for i, page in enumerate(LAYOUTS)),
    ]
    expected = [
        (page_id, url, "\n\n".join(LAYOUTS[page])) for page_id, url, page in rows
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows), weights)) == expected
    )


def test_training_on_labelled_pages_changes_extracted_text(spark):
    page = f"<div>{TWO}</div><p>{ONE}</p>"
    labelled = make_dataframe(
        spark, [(page, ONE)] * 50 + [(None, None)], "html string, main_text string"
    )
    pages_df = pages(spark, [(1, "u", page)])
    assert collect_sorted_rows(extract_main_text(pages_df, {}), "text") == [
        (f"{TWO}\n\n{ONE}",)
    ]
    assert collect_sorted_rows(
        extract_main_text(pages_df, fit_weights(labelled)), "text"
    ) == [(ONE,)]


def test_handles_empty_input(spark):
    assert fit_weights(build_weak_labels(pages(spark, []))) == {}
    assert extract_main_text(pages(spark, []), {}).count() == 0


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)
