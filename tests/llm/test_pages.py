"""Tests for main-text extraction and language identification. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, regexp_replace

from tests.llm.corpus import pages, generate_text
from tests.support import create_df, collect_rows
from uptally.__main__ import main
from uptally.llm import queries
from uptally.llm.__main__ import QUERIES
from uptally.llm.extraction import (
    best_region,
    fit_weights,
    label_by_landmarks,
    main_text,
)
from uptally.llm.language import fit_text_model, identify_languages

ONE = generate_text(1, 40)
TWO = generate_text(2, 40)
CHATTER = generate_text(3, 300)
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 5 + "</ul>"
EXTRACTION_CASES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><footer>{ONE}</footer>": "",
    "just a < b text": "just a < b text",
    "<article><h1>T</h1><p>a<b>b</b> &lt;c&gt;\n &amp;amp;<br>d<p>&#x1F331;</article>": "T ab <c> &amp; d 🌱",
    f"<title>t</title><script>x='</p><p>no'</script><!-- <p>no --><p title='a>b'>{ONE}<style>p{{}}": ONE,
    f"<article><p>{ONE}</p><div class='ad-slot'>{MENU}{CHATTER}</div><p>End.</p></article><p>Legal</p>": f"{ONE} End.",
    f"<main><p>{ONE}</p><section id=comments><article><p>{CHATTER}</p></article></section></main>": ONE,
    f"<body class=sidebar><div class='page has-sidebar'><p>{ONE}</p><aside>{CHATTER}</aside></div>": ONE,
    f"<div>{MENU}</div><div><h2>Title here</h2><p>{ONE}</p><p>{TWO}</p></div>"
    f"<div>{MENU}</div><div>Contact us</div>": f"Title here {ONE} {TWO}",
    f"<div>{generate_text(4, 20)}</div><div>\n<p>{ONE}</p><ul><li>{TWO}</ul>\n</div>"
    + f"<div><p>{generate_text(5, 25)}</p></div>" * 4: f"{ONE} {TWO}",
    f"<a href=#x>Skip</a><div class=sidebar-left><div id=story>{ONE}</div></div>": ONE,
    f"<table><tr><td>{MENU}<td>{ONE}<br><br>{TWO}<tr><td>{MENU}</table>": f"{ONE} {TWO}",
    f"<form><nav>{MENU}<article>{ONE}<p hidden>no</p>": ONE,
    f"<p>{ONE}</p></div></b><a href='cut off": ONE,
    f"<header><h1>Site</h1></header><article><header><h1><a href=/>Title</a></h1><p>By Ann</p></header>"
    f"<p>{ONE}</p></article>": f"Title {ONE}",
    f"<main><article><h1>Title</h1><p>{ONE}</p></article><div>{MENU}<p>{CHATTER}</p></div></main>": f"Title {ONE}",
    f"<article><h2>Teaser</h2><p>{TWO}</p></article><article><h1>Title</h1><p>{ONE}</p></article>": f"Title {ONE}",
    f"<article><h1>Title</h1><p>{ONE}</p><article><p>{CHATTER}</p></article></article>": f"Title {ONE}",
    f"<article><h1>Title</h1><article><p>{ONE}</p></article></article>": f"Title {ONE}",
    f"<article><h1>Title</h1></article><div class=story><p>{ONE}</p></div>": f"Title {ONE}",
    f"<div><p>{ONE}</p></div><div><h3>12 Kommentare</h3><p>{CHATTER}</p><p>{CHATTER}</p></div>": ONE,
    f"<main><p>{ONE}</p><div><div><h2>Comments <span>(1)</span></h2></div><p>{CHATTER}</p></div></main>": ONE,
    f"<div><p>{ONE}</p></div>"
    + f"<div><div><a href=/ann>Ann</a> wrote:</div><p>{CHATTER}</p></div>" * 3: ONE,
    f"<main><p>{ONE}</p><h2>Comments</h2><p>{TWO}</p></main>": f"{ONE} Comments {TWO}",
    f"<main><p>{ONE}</p><blockquote><p>Ann wrote:</p><p>{TWO}</p></blockquote></main>": f"{ONE} Ann wrote: {TWO}",
    f"<p>{TWO}</p><main><h1>Title</h1><div><h4>3 comments</h4><p>{ONE}</p></div></main>": f"Title 3 comments {ONE}",
    "<div>" * 20_000 + f"{CHATTER} " * 100: " ".join([CHATTER] * 100),
}


@pytest.fixture(scope="module")
def text_model(spark):
    rows = [
        ("aa", generate_text(1, 2_000)),
        ("bb", generate_text(2, 2_000, "sch ung ei ö tz")),
        ("aa", None),
        (None, "x"),
        ("cc", "12"),
    ]
    return fit_text_model(create_df(spark, "lang STRING, text STRING", rows))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_best_region_finds_maximum_sum_subarray(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[best_region(scores)]) == max_sum


@pytest.mark.parametrize("sample_rows", [0, 100])
def test_extracts_main_text_with_default_and_learned_weights(
    spark, data_dir, sample_rows
):
    weights = fit_weights(
        label_by_landmarks(spark.read.parquet(f"{data_dir}/pages.parquet"), sample_rows)
    )
    assert all((weight > 0) == is_word for (is_word, _, _), weight in weights.items())
    pages_df = pages(
        spark,
        [
            (page_id, None, page_html)
            for page_id, page_html in enumerate(EXTRACTION_CASES)
        ],
    )
    assert [
        text for _, text in collect_rows(pages_df.select("page_id", main_text(weights)))
    ] == list(EXTRACTION_CASES.values())


def test_learned_weights_remove_boilerplate_without_semantic_markup(spark):
    def build_page(n: int) -> str:
        return f"<pre>{generate_text(n, 30)}</pre><center><p>{generate_text(-n, 8)}</p></center>"

    labelled_rows = [
        *((build_page(n), [generate_text(n, 30)]) for n in range(1, 40)),
        (None, ["x"]),
        (build_page(1), None),
    ]
    weights = fit_weights(
        create_df(spark, "html STRING, content ARRAY<STRING>", labelled_rows)
    )
    ((default_text, trained_text),) = collect_rows(
        pages(spark, [(1, None, build_page(50))]).select(
            main_text({}), main_text(weights)
        )
    )
    assert (default_text, trained_text) == (
        f"{generate_text(50, 30)} {generate_text(-50, 8)}",
        generate_text(50, 30),
    )


def test_cli_extracts_article_text_for_each_page(spark, data_dir, duck, tmp_path):
    expected = []
    for page_id, url, page_html in duck.sql("FROM pages ORDER BY 1").fetchall():
        text = " ".join(
            html.unescape(
                re.sub(
                    "<.*?>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    main(["page_texts", data_dir, "--output", f"{tmp_path}/texts"], QUERIES)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/texts")) == expected


def test_language_falls_back_to_markup_and_url_only_when_text_is_inconclusive(
    spark, text_model
):
    reference_rows = [
        (n, "https://www.one.example.com/p", generate_text(n, 30))
        for n in range(100, 140)
    ]
    reference_rows += [
        (n, f"https://{host}/p", generate_text(n, 30, "sch ung ei ö tz"))
        for n in range(200, 210)
        for host in ("a.two.com", "three.co.uk")
    ]
    test_rows = [
        (1, "https://a.two.com/", f"<html lang=bb>{generate_text(1, 30)}"),
        (2, "https://user@A.two.com:8080/?q", None),
        (3, "https://b.two.com", ""),
        (4, "https://other.co.uk", "12345"),
        (5, "https://new.com", None),
        (6, None, "<HTML class=x LANG='BB-ch'>"),
        (7, None, "<html lang=zz>"),
        *[(None, None, None)] * 2,
    ]
    pages_df = pages(spark, reference_rows + test_rows).withColumn(
        "text", regexp_replace("html", "<.*?>", "")
    )
    predictions = collect_rows(
        identify_languages(pages_df, text_model),
        "page_id",
        "language",
        "suffix",
        "confidence",
    )
    assert len(predictions) == len(reference_rows + test_rows) and all(
        0 <= row[-1] <= 1 for row in predictions
    )
    assert [row[1:3] for row in predictions[:9]] == [
        *[("und", None)] * 2,
        *[
            ("aa", "com"),
            ("bb", "com"),
            ("bb", "com"),
            ("bb", "co.uk"),
            ("aa", "com"),
            ("bb", None),
            ("aa", None),
        ],
    ]


def test_handles_empty_input_and_untrained_language_model(spark, text_model):
    pages_df = pages(spark, [(1, "http://a.example", "words")]).withColumn(
        "text", col("html")
    )
    assert identify_languages(pages_df.limit(0), text_model).isEmpty()
    untrained_model = fit_text_model(create_df(spark, "lang STRING, text STRING", []))
    assert collect_rows(
        identify_languages(pages_df, untrained_model), "language", "confidence"
    ) == [("und", 0.0)]
    assert fit_weights(label_by_landmarks(pages_df.limit(0))) == {}
    assert pages_df.limit(0).select(main_text({})).collect() == []


def test_text_model_agrees_with_declared_language_on_sample_pages(spark, data_dir):
    predictions = collect_rows(
        queries.page_languages(spark, data_dir),
        "language",
        "text_language",
        "declared_language",
    )
    assert sum(len(set(row)) == 1 for row in predictions) > 0.98 * len(predictions) > 0
