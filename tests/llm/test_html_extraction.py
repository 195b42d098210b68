"""Test main text extraction on unseen HTML pages. All pages are synthetic."""

import html
import re
from random import Random
from statistics import fmean

import numpy as np
import pytest

from reelindex.llm.html_extraction import (
    find_best_region,
    extract_main_text,
    fit_extractor,
    auto_label_pages,
)
from reelindex.llm.html_tokens import render, tokenize
from reelindex.llm.queries import main_text
from tests.compare import read_table_rows
from tests.llm.documents import LONG_TEXT, generate_text, with_clashing_columns


def create_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    return with_clashing_columns(pages)


def generate_non_semantic_page(rng: Random) -> tuple[str, str]:
    """Return the HTML and main text of a page without semantic tags or class names."""
    blocks = [
        generate_text(rng, rng.choice([1, 5, 40, 90])) for _ in range(rng.randint(3, 7))
    ]
    links = "".join(
        f"<li><a href=/x>{generate_text(rng, 3)}</a>" for _ in range(rng.randint(2, 9))
    )
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    page = (
        f"<div class=c1><ul>{links}</ul></div><div class=top>{generate_text(rng, 25)}</div>"
        f"<div class=story><h2>{blocks[0]}</h2>{body}</div>"
        f"<div class=more><p>{generate_text(rng, 60)}</p></div><div>{generate_text(rng, 12)}</div>"
    )
    return page, "\n".join(blocks)


def test_best_region_is_maximum_subarray():
    rng = np.random.default_rng(0)
    for size in [*range(12)] * 20:
        scores = rng.integers(-4, 4, size)
        max_sum = max(
            scores[a:b].sum() for a in range(size + 1) for b in range(a, size + 1)
        )
        assert scores[slice(*find_best_region(scores))].sum() == max_sum
    assert find_best_region(np.array([-1, 2, -5, 2])) == (1, 2)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;amp;&#x41;&lt;p&gt;<P>d<br>e",
            "ab c &amp;A<p>\nd\ne",
        ),
        (
            "<script>'</p>x'</SCRIPT ><style>p{}</style><!-- <p>x --><p title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<p class=ad>x<p>a<div id=comments><div><p>x</div>x</div>b<form>x</form>",
            "a\nb",
        ),
        ("<body class=nav><div class=has-sidebar>a</div><i hidden>x</i>", "a"),
        ("<header>x</header><form><article><header>a</header>b<aside>x", "a\nb"),
        ("a</div></p><!-- never closed <p>x", "a"),
        ("a<script>never closed", "a"),
        ("a<!-->b<!--->c<!-- x --!>d", "abcd"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="endless-references"
        ),
        pytest.param(
            "<div>" * 50_000 + "a" + '<a b="' * 50_000, "a", id="deep-and-unclosed"
        ),
    ],
)
def test_renders_html_as_plain_text(page, text):
    assert render(tokenize(page)) == text


@pytest.mark.parametrize(
    "opening",
    [
        "<div class='page sidebar-left'><div class=sidebar>x</div><article>",
        "<article class='post category-social comments-open'>",
        "<nav><a href=/>x</a><article>",
    ],
)
def test_main_article_is_not_treated_as_boilerplate(opening):
    comments = "<div id=comments><article><h1>x</h1>x</article></div>"
    page = (
        f"{opening}<h1>a</h1><p>b<div class=ad>x</div><p>c{comments}</article><footer>x"
    )
    assert render(tokenize(page)) == "a\nb\nc"


def test_excludes_teasers_regardless_of_headings():
    teaser = "<article><h1>x</h1>x</article>"
    assert (
        render(tokenize(f"<div class=related>{teaser}</div><article>a</article>"))
        == "a"
    )
    assert (
        render(tokenize(f"<h1>a</h1><p>b<div class=related>{teaser}</div>")) == "a\nb"
    )
    assert render(tokenize(f"<aside>{teaser}</aside>")) == ""


def test_training_improves_accuracy_on_non_semantic_pages(spark):
    rng = Random(1)
    train_pages, test_pages = (
        create_pages_df(
            spark, [(n, *generate_non_semantic_page(rng)) for n in range(80)]
        )
        for _ in range(2)
    )
    expected = [row.text for row in test_pages.collect()]

    def compute_accuracy(weights) -> float:
        actual = extract_main_text(test_pages, weights).collect()
        return fmean(row.text == text for row, text in zip(actual, expected))

    assert compute_accuracy({}) < 0.5
    assert compute_accuracy(fit_extractor(train_pages)) > 0.95


def test_handles_edge_case_rows(spark, as_if_large):
    article = "<nav>x</nav><article><h1>a b</h1><p>c d<div class=ad>x</div><p>e</article><div>x"
    rows = [
        *[(1, article, "a b\nc d\ne")] * 2,
        (None, "just words", "just words"),
        (2, None, ""),
        (3, "", ""),
        (4, "<div><img src=x></div>", ""),
        (5, "<main><p>" + LONG_TEXT.replace("\n", "<p>"), LONG_TEXT),
    ]
    pages = create_pages_df(spark, rows)
    result = extract_main_text(pages, fit_extractor(auto_label_pages(pages)))
    assert result.select("page_id", "html", "text").collect() == rows


def test_empty_input(spark):
    pages = create_pages_df(spark, [])
    assert (
        extract_main_text(pages, fit_extractor(auto_label_pages(pages))).collect() == []
    )


def test_query_extracts_article_text(spark, large_sample_dir):
    expected = []
    for page in read_table_rows(large_sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(main_text(spark, large_sample_dir).collect()) == sorted(expected)
