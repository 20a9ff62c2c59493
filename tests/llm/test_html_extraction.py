"""Tests for HTML main-text extraction. All pages in this module are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelcast.llm import html_extraction, jobs
from panelcast.llm.decision_tree import Split, fit_tree
from panelcast.llm.html_blocks import split_blocks
from panelcast.llm.html_examples import generate_example_pages
from panelcast.llm.html_extraction import MainTextExtractor
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]

MAIN_CONTENT = [
    "The title",
    random_text(1, 60),
    "Short.",
    random_text(2, 25),
    random_text(3, 90),
]
TITLE = f"<h1>{MAIN_CONTENT[0]}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in MAIN_CONTENT[1:])
LINKS = "<ul>" + "<li><a href='/x'>Some link</a>" * 6 + "</ul>"
ASIDE = f"<p>{random_text(4, 30)}</p>"
REMARK = f"<p>{random_text(5, 250)}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{BODY}"
    f"<footer>Filed</footer></article><section id=comments><article>{REMARK}</article></section></main>"
    f"<aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "classes": f"<div class='cookieBar'>{ASIDE}</div><div class='wrap has-sidebar'><div class='entry'>{TITLE}"
    f"<div class='ad-slot'>{ASIDE}</div>{BODY}</div><div id='sidebar'>{ASIDE}</div></div><form>{ASIDE}</form>",
    "no marks": f"<div>{LINKS}</div><div>{ASIDE}</div><div>{TITLE}{BODY}</div><div>{LINKS}{ASIDE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>{ASIDE}{LINKS}</table>",
    "line breaks": f"<div>{LINKS}</div><div>{TITLE}{'<br><br>'.join(MAIN_CONTENT[1:])}</div><div>{LINKS}</div>",
    "one form": f"<form><div class=menu>{LINKS}</div><div>{TITLE}{BODY}</div><div class=footer>{ASIDE}</div></form>",
    "nothing else": TITLE + BODY,
    "split": f"<article>{TITLE}<div><div class=a><p>{MAIN_CONTENT[1]}<p>{MAIN_CONTENT[2]}</div><div><p>{MAIN_CONTENT[3]}<p>{MAIN_CONTENT[4]}</article>",
    "no top heading": f"<form><div class='post tag-ads'><h2>{MAIN_CONTENT[0]}</h2>{BODY}</div><aside>{ASIDE}</aside></form>",
    "flat": f"<div>Welcome to this site</div>{LINKS}{TITLE}{BODY}{LINKS}<div>All rights reserved</div>",
    "long thread": f"<div>{TITLE}{BODY}</div><div><div>{REMARK}</div><div>{REMARK}</div></div>",
    "title apart": f"<div>{LINKS}</div><div>{TITLE}<div>{BODY}</div></div><div>{ASIDE}</div>",
    "misleading ids": f"<nav>{LINKS}</nav><article>{TITLE}<section id=intro><p>{MAIN_CONTENT[1]}</section><section "
    f"id=related-work><h2 id=binary-search>{MAIN_CONTENT[2]}</h2><p>{MAIN_CONTENT[3]}</section><section id=discussion><p>{MAIN_CONTENT[4]}",
    "open for comments": f"<nav>{LINKS}</nav>{TITLE}<article class='post comments-open'>{BODY}</article>",
    "misleading wrapper": f"<div class=content-sidebar-wrap><article><h2>{MAIN_CONTENT[0]}</h2>{BODY}</article></div>",
    "teaser": f"<nav>{LINKS}</nav><main>{TITLE}{BODY}</main><article><p>{random_text(6, 12)}</p></article>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.from_examples(spark)


def make_pages(spark, htmls):
    return spark.createDataFrame([(html,) for html in htmls], "html string")


def extract(spark, extractor, htmls) -> list[str]:
    return [row.text for row in extractor.transform(make_pages(spark, htmls)).collect()]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n c<p>un<b>broken</b><br>on",
            ["a &lt; b é c", "unbroken on"],
        ),
        (
            "<title>t</title><script>a='</p>'</SCRIPT >x<!-- <p>no --><style>p{}</style>y",
            ["xy"],
        ),
        (
            "<div title='a>b'>1 < 2</div></div></p>tail<script>never closed",
            ["1 < 2", "tail"],
        ),
        ("one<br> <br>two<hr>three<button>no</button><p cut", ["one", "two", "three"]),
    ],
)
def test_split_blocks_handles_malformed_html(html, expected):
    assert [block.text for block in split_blocks(html)] == expected


def test_block_word_count_and_link_density():
    blocks = split_blocks(
        "<p>one two <a href=x>three four</a><li><a href=y>unclosed</li><p><a name=z>anchor</a>"
    )
    assert [(block.words, block.link_density) for block in blocks] == [
        (4, 0.5),
        (1, 1),
        (1, 0),
    ]


def test_fit_tree_recovers_labelling_rule():
    a, b = np.divmod(np.arange(100.0), 10)
    assert fit_tree({"a": a, "b": b}, (a > 6) & (b < 5), 5, 1) == Split(
        "a", 6.5, False, Split("b", 4.5, True, False)
    )


def test_job_extracts_article_from_every_sample_page(spark, source):
    def extract_article(html: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*)</article>", html or "", re.DOTALL)
        )
        blocks = (
            unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    rows = read_sample_rows(source, "pages")
    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in rows
    ]
    assert sorted(jobs.page_texts(spark, source).collect()) == sorted(expected)


def test_generalizes_to_unseen_layouts(spark, extractor):
    text_by_layout = dict(zip(LAYOUTS, extract(spark, extractor, LAYOUTS.values())))
    assert [
        name
        for name, text in text_by_layout.items()
        if text != "\n\n".join(MAIN_CONTENT)
    ] == []


def held_out_accuracy(spark, extractor) -> float:
    htmls, expected_texts = zip(*generate_example_pages(600, seed=1))
    actual, expected = (
        {
            (page_index, word)
            for page_index, text in enumerate(texts)
            for word in text.split()
        }
        for texts in (extract(spark, extractor, htmls), expected_texts)
    )
    return len(actual & expected) / max(len(actual), len(expected))


def test_held_out_accuracy(spark, extractor):
    assert held_out_accuracy(spark, extractor) > 0.98


def test_accuracy_drops_without_word_count_and_link_density_features(
    spark, monkeypatch
):
    def tag_only_features(*args, original_features=html_extraction._features) -> dict:
        features = original_features(*args).items()
        return {
            name: lit(0.0) if re.search("words|density|share", name) else value
            for name, value in features
        }

    monkeypatch.setattr(html_extraction, "_features", tag_only_features)
    assert held_out_accuracy(spark, MainTextExtractor.from_examples(spark)) < 0.9


def test_fit_on_custom_training_data(spark):
    training_rows = [
        (f"<p>{random_text(n, 30)}</p><p>note {n}</p>", f"note {n}") for n in range(20)
    ] + [(None, "x"), ("<p>x", None)]
    extractor = MainTextExtractor.fit(
        spark.createDataFrame(training_rows, "html string, text string")
    )
    assert extract(
        spark, extractor, [f"<p>{random_text(99, 40)}</p><p>a note</p>"]
    ) == ["a note"]


def test_edge_case_rows(spark, extractor):
    deeply_nested_html = "<div>" * 50_000 + f"<article>{BODY * 1000}"
    htmls = [
        None,
        "",
        "<" * 100_000 + "<nav>",
        f"<nav>{LINKS}</nav>",
        deeply_nested_html,
        deeply_nested_html,
    ]
    rows = extractor.transform(
        with_clashing_columns(make_pages(spark, htmls))
    ).collect()
    full_text = "\n\n".join(MAIN_CONTENT[1:] * 1000)
    assert [row.n_chars for row in rows] == [
        0,
        0,
        100_000,
        0,
        len(full_text),
        len(full_text),
    ]
    assert rows[0].text == "" and rows[-1].text == full_text
    assert_clashing_columns_preserved(rows)


def test_empty_input(spark, extractor):
    assert extract(spark, extractor, []) == []
    assert (
        MainTextExtractor.fit(
            spark.createDataFrame([], "html string, text string")
        ).tree
        is False
    )
