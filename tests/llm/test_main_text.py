"""Test main-text extraction on synthetic pages outside the classifier's training set."""

import html
import re

from tabwright.llm import jobs
from tabwright.llm.html_blocks import extract_text_blocks
from tabwright.llm.main_text import MainTextExtractor
from tests.llm.corpus import (
    numbered,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import values

PROSE = " ".join(
    ["The river rose again in the night and the ferry stayed on the far bank."] * 3
)
LINK_LIST_HTML = "<ul>" + '<li><a href="/x">Another page</a>' * 4 + "</ul>"
LABELLED_SCHEMA = "html string, main_blocks array<string>"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just text": "just text",
    "<html><head><title>Only a title</title></head></html>": "",
    "<article>a &amp; b&#33; &lt;p&gt; &#x1F600;\n\tc<br>d<b>e</b>": "a & b! <p> 😀 c de",
    '<form>Search<article class="tag-social">kept</article><article class=comment>no': "kept",
    '<script>s = "</p><p>no"</script><style>p{}</style><!-- <p>no --><article>yes': "yes",
    "<article><p><b>open<p>never closed</article><footer>small print": "open never closed",
    "<article>seen <span hidden>not</span>still<div style='display: none'>no": "seen still",
    "<article>a<![if odd]> < b <button>Press</button></article>": "a < b",
    f"""<body class="has-sidebar"><header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav>
        <div id="cookieBar">{PROSE}</div><main><article><header><h1>Flood</h1></header>
        <p>Short.<div class="ad">{PROSE}</div><p>{PROSE} <a href="/">More</a>
        <form><label>Your mail</label><input></form></article><aside>{PROSE}</aside>
        <section class="comments"><article><p>{PROSE}</article></section></main>
        <footer>{PROSE}</footer>""": f"Flood Short. {PROSE} More",
    f"{LINK_LIST_HTML}<h2>Flood</h2><p>{PROSE}<p>{PROSE}{LINK_LIST_HTML}<div>© Town": f"Flood {PROSE} {PROSE}",
    f"<article>&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
    f"{LINK_LIST_HTML}<p>{PROSE}{LINK_LIST_HTML}": PROSE,
    "<article>" + "<div>" * 20_000 + "deep": "deep",
    "<article>" + f"<p>{PROSE}" * 20_000: " ".join([PROSE] * 20_000),
}


def extract_texts(spark, extractor: MainTextExtractor, pages: list) -> list[str]:
    pages_df = with_conflicting_columns(numbered(spark, pages))
    return values(
        pages_df.withColumn("text", extractor.main_text("text")), "text", "doc_id"
    )


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    extractor = MainTextExtractor.from_examples(spark)
    assert extract_texts(spark, extractor, [*EXPECTED_TEXT_BY_HTML, "just text"]) == [
        *EXPECTED_TEXT_BY_HTML.values(),
        "just text",
    ]
    assert extract_texts(spark, extractor, []) == []


def test_blocks_include_word_count_and_link_density(spark):
    page_df = numbered(
        spark, ['<h1>Top</h1>one <a href="/">two three</a> four<nav>menu</nav>']
    )
    assert list(map(tuple, page_df.select(extract_text_blocks("text")).first()[0])) == [
        ("Top", 1, 0.0, 1, 0, 0),
        ("one two three four", 4, 0.5, 0, 0, 0),
        ("menu", 1, 0.0, 0, 0, 1),
    ]


def test_decision_tree_learns_from_adjacent_block_features(spark):
    page = "<p>before<p><a href=/>link</a><p>after<p>last"
    labelled_df = spark.createDataFrame(
        [(page, ["after"])] * 8 + [(page, None), (None, [])], LABELLED_SCHEMA
    )
    unseen_page = "<p>one<p>two<p><a href=/>three</a><p>four<p>five<p>six"
    assert extract_texts(spark, MainTextExtractor.fit(labelled_df), [unseen_page]) == [
        "four"
    ]


def test_preserves_all_text_without_training_data(spark):
    extractor = MainTextExtractor.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert extract_texts(spark, extractor, ["<nav>menu</nav><p>text"]) == ["menu text"]


def test_job_extracts_article_from_every_sample_page(spark, larger_tables):
    expected = []
    for page_id, url, page in sorted(
        read_sample_rows(larger_tables, "pages", "page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(jobs.main_texts(spark, larger_tables)) == expected
