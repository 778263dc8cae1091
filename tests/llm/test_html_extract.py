"""Test main-text extraction on synthetic websites."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forkprint.llm import queries
from forkprint.llm.html_blocks import UNMARKED, Block, parse_blocks
from forkprint.llm.html_extract import extract_main_text, assign_section
from forkprint.llm.html_passages import PASSAGE_TOKENS, TokenStream
from tests.llm.corpora import generate_text
from tests.support import get_physical_plan, collect_sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
MALFORMED_HTML_FRAGMENTS = [
    *"<>/&#;x \"='![]-?",
    "<p>",
    "</b>",
    "<script>",
    "<![",
    "&#" + "9" * 5000,
]


def extract_texts(spark, pages: list[str], **options) -> list[str]:
    df = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://site.test/{n}", page) for n, page in enumerate(pages)],
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(df, **options).select("page_id", "text")
        )
    ]


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    blocks = [
        "Home",
        "About us",
        generate_text(("advert", page_id % 5), 12),
        *paragraphs,
        f"{generate_text('legal', 90)} Page {page_id}.",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    "section_bytes", [1 << 21, 80_000], ids=["one section", "several"]
)
def test_removes_repeated_boilerplate_without_semantic_markup(spark, section_bytes):
    articles = [
        [
            generate_text((n, "title"), 3),
            generate_text((n, 1), 40),
            generate_text((n, 2), 25),
        ]
        for n in range(150)
    ]
    articles[7] = articles[8] = articles[9]
    pages = [make_non_semantic_page(n, article) for n, article in enumerate(articles)]
    assert extract_texts(spark, pages, section_bytes=section_bytes) == [
        " ".join(article) for article in articles
    ]


@pytest.mark.parametrize("section_bytes", [1 << 21, 60_000, 600])
def test_boilerplate_threshold_is_exact_for_any_section_size(spark, section_bytes):
    """An advert on 10 of 500 pages counts as boilerplate, but a quotation on 9 does not."""
    articles = [
        [generate_text(n, 20), *[generate_text("quotation", 12)] * (n < 9)]
        for n in range(500)
    ]
    pages = [
        "<p>".join(["", *article, *[generate_text("advert", 12)] * (n >= 490)])
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, section_bytes=section_bytes) == [
        " ".join(article) for article in articles
    ]


def test_removes_unmarked_comments_separated_from_body_by_boilerplate(spark):
    articles = [[generate_text((n, part), 30) for part in range(2)] for n in range(6)]
    pages = [
        f"<div class=a><p>{first}</div><div>Advertisement</div><div class=a><p>{second}</div>"
        f"<div class=b><h3>What readers say</h3><div><p>{generate_text(('comment', n), 15)}</div></div>"
        for n, (first, second) in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == [" ".join(article) for article in articles]


def test_shuffles_pages_once(spark, small_dir):
    texts = extract_main_text(
        spark.read.parquet(f"{small_dir}/pages.parquet"), section_bytes=10_000
    )
    texts.collect()
    final_plan = get_physical_plan(texts).partition("Initial Plan")[0]
    assert len(re.findall(r"ShuffleQueryStage.*\n.*ReusedExchange", final_plan)) >= 2


@pytest.mark.parametrize(
    "text", ["string(id)", "'same'"], ids=["pages without id", "one row repeated"]
)
def test_null_page_ids_cause_no_skew_or_data_loss(spark, text):
    texts = spark.range(0, 800, numPartitions=16).selectExpr(f"{text} AS text")
    pages = texts.selectExpr(
        "bigint(NULL) AS page_id", "string(NULL) AS url", "'<p>' || text AS html"
    )
    assert (
        max(
            size for _, size in pages.groupBy(assign_section(lit(40))).count().collect()
        )
        <= 200
    )
    assert collect_sorted_rows(
        extract_main_text(pages, section_bytes=2000).select("text")
    ) == collect_sorted_rows(texts)


def test_ignores_repetition_across_hosts(spark):
    rows = [
        (
            n,
            f"https://host{n}.test/",
            f"<p>{generate_text('same', 20)}<p>{generate_text(n, 20)}",
        )
        for n in range(4)
    ]
    assert [
        row.n_repeated_blocks
        for row in extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()
    ] == [0] * 4


def test_removes_article_blocks_only_if_repeated_on_nearly_all_pages(spark):
    articles = [
        [generate_text(n, 60), *[generate_text("quotation", 30)] * (n % 2)]
        for n in range(12)
    ]
    pages = [
        f"<article><p>{'<p>'.join(article)}<p>Tell your friends!</article>"
        for article in articles
    ]
    assert extract_texts(spark, pages) == [" ".join(article) for article in articles]


def test_extracts_single_page_using_only_markup(spark):
    page = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>
        <body class="has-sidebar"><header><p>Site</header><nav><ul><li><a href="/">Home</a><li>More</ul></nav>
        <div class="cookie-box">We use cookies</div><main><article class="post tag-cookies"><header><h1>The  title</h1>
        </header><!-- <p>no</p> --><p title="a > b"><b>Fish &amp; chi</b>ps&#33; &lt;b&gt;<br>Next\n line
        <p><b>Open<p>End
        <aside>See also</aside><div class="ad"><div>Buy</div>now</div><p hidden>Secret<form><label>Mail</label></form>
        <section id="comments"><article>First!</article></section><p>Last</p></article></main><div>Stray</div>
        <footer>&copy; Site"""
    assert extract_texts(spark, [page]) == [
        "The title Fish & chips! <b> Next line Open End Last"
    ]


def test_extracts_main_element_from_page_wrapped_in_form(spark):
    assert extract_texts(
        spark,
        ["<form>Search<main><header>Title</header>Text<nav>Next</nav></main>Send"],
    ) == ["Title Text"]


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None, None),
        (2, None, ""),
        (3, "x", "bare text"),
        (None, "x://a/", "<p>twice"),
        (4, "x://b/", long_text),
    ]
    pages = table(
        spark,
        f"{PAGES_SCHEMA}, text int, host int",
        [(*row, 1, 2) for row in [*rows, rows[3]]],
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "bare text"),
        (4, long_text),
        (None, "twice"),
        (None, "twice"),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages).select("page_id", "text"))
        == expected
    )
    assert extract_main_text(pages.limit(0)).collect() == []


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS), max_size=20))
def test_parses_malformed_html(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


def test_suffix_array_page_counts_match_brute_force():
    rng, window = random.Random(3), PASSAGE_TOKENS
    pages = [
        [rng.choices("ab", k=rng.randint(7, 14)) for _ in range(rng.randint(0, 4))]
        for _ in range(25)
    ]
    streams = ["".join("<" + "".join(block) for block in page) for page in pages]
    expected = []
    for stream in streams:
        counts = [
            sum(stream[pos : pos + window] in other for other in streams)
            for pos in range(len(stream) - window + 1)
        ]
        max_counts = [
            max(counts[max(0, pos - window + 1) : pos + 1])
            for pos in range(len(stream))
        ]
        blocks = re.finditer("<[ab]+", stream)
        expected += [
            sorted(max_counts[slice(*block.span())])[len(block[0]) // 5]
            for block in blocks
        ]
    tokens = TokenStream(
        [
            [Block(" ".join(block), "p", 0, UNMARKED, False) for block in page]
            for page in pages
        ]
    )
    assert tokens.per_block(tokens.pages_per_passage()).tolist() == expected


def test_query_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert [
        row[:4]
        for row in collect_sorted_rows(queries.page_main_text(spark, medium_dir))
    ] == expected
