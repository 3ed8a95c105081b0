"""Tests for HTML main text extraction on pages with known article text. All sites and pages are synthetic."""

from pyspark.sql import functions as F

from claimlake.llm.html_extraction import (
    infer_templates,
    extract_main_text,
    nest_classes,
)
from tests.llm.corpora import prose
from tests.support.tables import make_df, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    f"&#{'9' * 5000};": "\ufffd",
    "plain &amp;amp; 1 < 2": "plain &amp; 1 < 2",
    "<P>a<B>b</B>\n c<br>d<p><i>e<p>f &#233;&#x1F600;&nbsp;": "ab c d\n\ne\n\nf é😀",
    '<title>t</title><script>"</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>no</style><script>no': "yes",
    "<header>no</header><article><header><h1>Head</h1>by no one</header><p>Body<aside>no</aside>"
    '<form>no</form><div class="ad-slot">no</div><p hidden>no<section id=comments><article>no': "Head\n\nBody",
    '<form><div class="has-sidebar"><main><ul><li>one<li>two</ul></main></div></form><footer>no': "one\n\ntwo",
    "<div>" * 20_000 + "<p>" + prose(1, 100_000): prose(1, 100_000),
}


def make_site_without_semantic_markup() -> tuple[list[tuple], list[str]]:
    """Build pages whose article text can only be separated from boilerplate by cross-page comparison."""
    articles = [
        [prose(10 * n + block, 40 if n else 2) for block in range(1 + n % 3)]
        for n in range(12)
    ]
    for article in articles[6:]:
        article += ["A passage that", "many articles quote."]
    page_template = (
        "<div id=p>{terms}</div><div id=q><div id=r><p>{blocks}<h5>Thanks for reading</h5></div>"
        "<div id=s>{teaser}</div></div>"
    )
    rows = [
        (
            n,
            f"https://{'WWW' if n % 2 else 'www'}.site.test:8{n}/{n}",
            page_template.format(
                terms=prose(999, 300), teaser=prose(-n, 8), blocks="<p>".join(article)
            ),
        )
        for n, article in enumerate(articles)
    ]
    return rows, ["\n\n".join(article) for article in articles]


def test_extracts_article_text_from_each_page(spark):
    rows, expected = make_site_without_semantic_markup()
    for html, text in SINGLE_PAGE_CASES.items():
        rows.append(
            (len(rows), None if len(rows) % 2 else f"http://lone{len(rows)}.test", html)
        )
        expected.append(text)
    for _ in range(8):
        rows.append(
            (
                len(rows),
                "http://copies.test",
                "<article><h1>Same</h1><p>story</p></article>",
            )
        )
        expected.append("Same\n\nstory")
    pages_df = make_df(
        spark, PAGES_SCHEMA, [*rows, rows[0], (None, None, "<p>nameless")]
    ).withColumn("host", F.lit(1))
    assert to_sorted_tuples(extract_main_text(pages_df)) == [
        (n, url, text) for (n, url, _), text in zip(rows, expected)
    ]


def test_template_nests_repeated_blocks_in_root_slot(spark):
    template = infer_templates(
        make_df(spark, PAGES_SCHEMA, make_site_without_semantic_markup()[0])
    ).collect()
    root_tokens = {row["token"] for row in template if row["slot"] is None}
    assert sum(row["is_text"] for row in template) == 2
    assert [
        row["slot"] in root_tokens for row in template if row["slot"] is not None
    ] == [True, True]


def test_overlapping_or_out_of_order_classes_are_invalid():
    classes = {
        token: members
        for members in ([1, 2, 3], [4, 5], [6, 7], [8, 9])
        for token in members
    }
    slots, invalid_classes = nest_classes([1, 4, 0, 5, 4, 5, 6, 2, 7, 9, 8, 3], classes)
    assert (slots[1], slots[4], invalid_classes) == (None, 1, {6, 8})


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0
