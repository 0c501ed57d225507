"""All pages in these tests are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgauge.llm import jobs
from feedgauge.llm.html_extraction import extract_main_text, extract_article
from feedgauge.llm.page_templates import hash_class_layouts
from tests.llm.building import (
    assert_passed_through,
    generate_words,
    with_clashing_columns,
)

SCHEMA = "url string, html string, expected string"


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng.randrange(10**9), num_words))


def make_unmarked_page(seed: int, article_seed: int) -> tuple[str, str]:
    """Return the HTML and article text of a page where no tag or class identifies the article."""
    rng = random.Random(seed)
    article_rng = random.Random(f"article {article_seed}")
    blocks = [
        generate_text(article_rng, 5),
        *(
            generate_text(article_rng, article_rng.choice([2, 60]))
            for _ in range(article_rng.randint(1, 5))
        ),
    ]
    ad_text = generate_text(random.Random(f"advert {rng.randrange(3)}"), 60)
    comments = "".join(
        f"<div class=k><div class=l>{generate_text(rng, 1)}</div>"
        f"<div class=m>{generate_text(rng, 40)}</div></div>"
        for _ in range(rng.randrange(5))
    )
    page = f"""<body><div class=a><a href=/>Home</a> Welcome, dear reader, to our site</div>
        <div class=b><div class=c>{ad_text}</div>
        <div class=d><h1>{blocks[0]}</h1><div class=e>Tell your friends</div>
        <p>{"<p>".join(blocks[1:])}<p>Thanks for reading.</div>
        <div class=f>{comments}</div></div><div class=g>Printed at {seed} o'clock</div>"""
    return page, " ".join(blocks)


def assert_extracted(spark, rows: list[tuple]) -> None:
    actual = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(actual) == len(rows)
    assert [row.text for row in actual] == [row.expected for row in actual]


def test_template_extracts_unmarked_articles_despite_duplicates(
    spark, nothing_is_small
):
    pages = [make_unmarked_page(seed, min(seed, 40)) for seed in range(60)]
    assert all(extract_article(page, {}) != article for page, article in pages)
    assert_extracted(
        spark, [(f"http://a.example/{n}", *page) for n, page in enumerate(pages)]
    )


def test_shared_lines_and_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rng, rows = random.Random(0), []
    for i in range(40):
        quoting_blocks = [
            generate_text(rng, 30),
            *["A line that many quote."] * (i % 2),
        ]
        for host, blocks in (
            ("often", quoting_blocks),
            ("always", ["The only story.", "Told again."]),
        ):
            page = f"<div class=ad>{i}</div><article><p>{'<p>'.join(blocks)}</article>"
            rows.append((f"http://{host}.example/", page, " ".join(blocks)))
    assert_extracted(spark, rows)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&#33;\n\t<b>c</b>d<br>e<p>f", "a &lt; b! cd e f"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->1 < 2",
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><p title='a>b'>x<aside>s</aside><footer>f",
            "x",
        ),
        (
            "<article><header><h1>T</h1><p>by</header><p>x<form>f</form></article><p>else",
            "T x",
        ),
        (
            "<article>x <span class=ad>y</span> <a href=/>z</a><p hidden>no</article>",
            "x z",
        ),
        (
            "<main><article>x</article><div id=comments><article>long comment</article>",
            "x",
        ),
        (
            "<form><div class='has-sidebar'><main><h1>T</h1><p>x</main><button>b</button>",
            "T x",
        ),
        ("<div class=cookie-notice>c</div><ul><li><a href=/>menu</a></ul><p>x", "x"),
        (
            "<table><tr><td><a href=/>m</a><td><p>some<p>text<tr><td>c</table>",
            "some text",
        ),
        ("<div>words beside it</div><article></article>", ""),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_article_without_template(page, text):
    assert extract_article(page, {}) == text


SPLIT_LAYOUTS = [
    "<main><section>{}</section><section>{}</section><section>{}</section></main><p>else",
    "<main>{}<div class=a><div>{}</div></div><ul><li>{}</ul></main>",
    "<div><section>{}</section><section>{}</section><section>{}</section></div>",
    "<div class=a><h2>{}</h2></div><div class=b><div><p>{}</div><div><p>{}</div></div>",
    "<div class=part>{}</div><div class=part>{}</div><div class=part>{}</div>",
]


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_containers(layout):
    parts = [
        generate_text(random.Random(num_words), num_words) for num_words in (5, 140, 30)
    ]
    assert extract_article(layout.format(*parts), {}) == " ".join(parts)


def test_template_distinguishes_article_sections_from_unmarked_ads_and_comments(spark):
    rng, rows = random.Random(0), []
    for i in range(40):
        parts = [
            generate_text(rng, 5),
            generate_text(rng, 200),
            generate_text(rng, 20 if i else 900),
        ]
        ad_text = generate_text(random.Random(i % 3), 30)
        comments = "".join(
            f"<div class=k><h4>{generate_text(rng, 1)}</h4><p>{generate_text(rng, 20)}</div>"
            for _ in range(i % 5)
        )
        sections = "".join(f"<section><p>{part}</section>" for part in parts)
        page = f"<main><div class=c><p>{ad_text}</div>{sections}<div class=f>{comments}</div></main>"
        rows.append((f"http://a.example/{i}", page, " ".join(parts)))
    assert_extracted(spark, rows)


@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;!-pa", "div", "h1", "article", "main", "script"])
    )
)
def test_parser_handles_arbitrary_markup(parts):
    text = extract_article("".join(parts), {})
    assert text == " ".join(text.split())


def test_classes_must_be_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 20, 4: 20}
    nested = hash_class_layouts([1, 3, 4, 9, 3, 4, 2], class_by_token)
    assert None not in nested.values() and nested == hash_class_layouts(
        [1, 3, 4, 2], class_by_token
    )
    assert hash_class_layouts([3, 4, 1, 2], class_by_token)[20] not in (
        None,
        nested[20],
    )
    assert hash_class_layouts([1, 3, 4, 4, 3, 2], class_by_token) == {
        10: nested[10],
        20: None,
    }
    assert hash_class_layouts([1, 3, 2, 4], class_by_token) == {
        10: nested[10],
        20: None,
    }


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(0, 100_000))
    rows = [
        (None, None, ""),
        ("", "", ""),
        *[(None, "<p>x", "x")] * 7,
        ("no host", long_text, long_text),
    ]
    rows += [("http://deep.example", "<div>" * 20_000 + "x" + "</span>" * 20_000, "x")]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS text")
    )
    result_df = extract_main_text(pages)
    assert result_df.where("text = expected").count() == len(rows)
    assert_passed_through(result_df, [])
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_article_from_every_sample_page(spark, medium_tables):
    pages = pd.read_parquet(f"{medium_tables}/pages.parquet").set_index("page_id").html
    actual = jobs.page_texts(spark, medium_tables).collect()
    assert len(actual) == len(pages)
    for row in actual:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
