"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerwatch.llm import jobs
from ledgerwatch.llm.html_templates import (
    hash_class_orders,
    infer_templates,
    extract_main_text,
    extract_page_text,
    summarize_pages,
    compute_token_classes,
)
from ledgerwatch.llm.html_tokens import Page
from tests.llm.corpus import prose, read_sample_table, table

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    # This markup has no semantic hints, so boilerplate can only be detected by comparing pages.
    "plain.example": """<div class=a>{links}</div><div class=b><h1>{title}</h1><p>{notice}</p>{paragraphs}
        <div class=c>Tell your friends about us</div></div><div class=d>{notice} {notice}</div>
        <div class=e>{aside}</div>""",
    "tables.example": """<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td>{aside}</tr>
        <tr><td colspan=3>{notice}</table>""",
    "talkative.example": """<div class=k><div class=l><header><h1>{title}</h1></header>{paragraphs}</div>
        <div class=m><h3>Said about {title}</h3>{replies}</div><div class=n><p>{aside}<p>{aside} {aside}</div></div>""",
    "inline.example": "<div class=o><h2>{title}</h2>{paragraphs}{replies}</div><div class=q>{aside}</div>",
    "flat.example": "<body><p>Welcome to our site</p><h1>{title}</h1>{paragraphs}<p>{notice}</p>",
    "named.example": """<header><h1>Site</h1><nav>{links}</nav></header><div class="wrap has-sidebar"><main><article>
        <header><h1>{title}</h1><div>by {aside}</div></header><div class=entry>{paragraphs}
        <div class="ad-slot">{aside}</div></div></article><section id=comments><article><p>{comment}</article></section>
        </main><aside>{aside}</aside></div><form><label>Mail</label><input></form><footer>{aside}</footer>""",
}


def make_site_page(rng, layout):
    title = prose(rng, 5)
    paragraphs = [prose(rng, rng.randrange(15, 60)) for _ in range(rng.randrange(1, 6))]
    page = layout.format(
        title=title,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links=" ".join(
            f'<a href="/{i}">{prose(rng, 3)}</a>' for i in range(rng.randrange(3, 40))
        ),
        notice=prose(random.Random(0), 200),
        aside=prose(rng, 8),
        comment=prose(rng, 300),
        replies="".join(
            f"<div class=r>{prose(rng, 2)}<p>{prose(rng, 99)}</div>"
            for _ in range(rng.randrange(4))
        ),
    )
    return page, " ".join([title, *paragraphs])


def run_extraction(spark, rows):
    pages_df = table(spark, rows, PAGES_SCHEMA)
    return extract_main_text(pages_df, infer_templates(pages_df)).collect()


def test_removes_template_boilerplate_per_host(spark):
    rng, rows, expected = random.Random(9), [], {}
    for host, layout in [
        *LAYOUTS.items(),
        *[("mixed.example", layout) for layout in list(LAYOUTS.values())[:2]],
    ]:
        for _ in range(12):
            page, expected[len(rows)] = make_site_page(rng, layout)
            rows.append(
                (
                    len(rows),
                    f"https://user@{host.upper() if len(rows) % 2 else host}:80/{len(rows)}",
                    page,
                )
            )
    assert {row.page_id: row.text for row in run_extraction(spark, rows)} == expected
    assert extract_page_text(rows[0][2], {}) != expected[0]


# Placeholders: @ is an article paragraph, # is a short article phrase, = is a fixed heading, ? is non-article text.
ARTICLES = [
    "<article><h1>#</h1><p>@</p><ol><li><p>#</p><pre>#</pre></li><li><p>#</p><pre>#</pre></li></ol></article>",
    "<div class=x><h1>#</h1><p>@</p><ol class=steps><li><p>#</p><pre>#</pre><li><p>#</p><pre>#</pre></ol></div>",
    "<article><p>@</p><ul><li>#<ul><li>#<li>#</ul><li>#<ul><li>#</ul></ul></article>",
    "<main><h1>#</h1><section id=history><h2>=</h2><p>@<p>@</section><section id=usage><h2>=</h2><p>#</section></main>",
    "<div class=content><p>@<p>@</div><article>five words of a teaser</article>",
    '<article class="post category-social"><h2>#</h2><p>@</p></article>',
    '<div class="social-story"><h2>#</h2><p>@<p>@</div>',
    "<article><h1>#</h1><p>@<section id=related-work><p>@</section><section id=related-posts><p>?</section></article>",
    "<article><header><h1>#</h1><p class=byline>?</p><p>@</p></header><p>@<p>@<p>@</article>",
    "<div class=x><h1>#</h1><div class=y>@</div><div class=z><p>@<p>@<p>@</div><div class=w><p>#</div></div><div>?",
    "<div class=x><h1>#</h1><p>@<div class=f>#<p>#</div><div class=f>#<p>#</div><p>#</p><h3>Said</h3>{replies}</div>",
]


def test_preserves_article_lists_sections_and_lead_paragraphs(spark, tmp_path):
    rng, rows, expected = random.Random(11), [], []

    def fill_placeholder(match):
        text = (
            "Usage"
            if match[0] == "="
            else prose(rng, 4 if match[0] == "#" else rng.randrange(30, 50))
        )
        expected[-1] += [text] * (match[0] != "?")
        return text

    for host, article in enumerate(ARTICLES):
        boilerplate = (
            "<div class=sidebar><p>?</div><div id=comments><h2>Said</h2><p>?<p>?</div>"
            * (host != 6)
        )
        layout = f"<nav>?</nav>{article.format(replies='<div class=r>?<p>?</div>' * 2)}{boilerplate}<footer>?</footer>"
        for _ in range(12):
            expected.append([])
            rows.append(
                (
                    len(rows),
                    f"http://h{host}.example/",
                    re.sub("[@#?]|(?<=>)=", fill_placeholder, layout),
                )
            )
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    actual = sorted(jobs.page_texts(spark, str(tmp_path)).collect())
    assert {
        row.url
        for row, texts in zip(actual, expected, strict=True)
        if row.text != " ".join(texts)
    } == set()


def test_handles_twenty_layouts_per_host_and_very_long_page(spark):
    rng, pages = random.Random(12), []
    for prefix in "abcdefghijklmnopqrst":
        pages += [
            make_site_page(
                rng, LAYOUTS["plain.example"].replace("class=", f"class={prefix}")
            )
            for _ in range(4)
        ]
    extra_paragraphs = [prose(rng, 20) for _ in range(20_000)]
    long_page = pages[0][0].replace(
        "<div class=ac>", f"<p>{'<p>'.join(extra_paragraphs)}<div class=ac>"
    )
    pages[0] = long_page, " ".join([pages[0][1], *extra_paragraphs])
    rows = [(i, "http://a.example/", page) for i, (page, _) in enumerate(pages)]
    assert [row.text for row in sorted(run_extraction(spark, rows))] == [
        text for _, text in pages
    ]


def test_token_classes_group_by_occurrence_vector(spark):
    rng = random.Random(13)
    pages = [make_site_page(rng, LAYOUTS["talkative.example"])[0] for _ in range(8)]
    counts_by_page = [Counter(Page(page).sequence) for page in pages]
    expected = defaultdict(set)
    for token in {
        token for counts in counts_by_page for token in counts if token % 2 == 0
    }:
        expected[tuple(counts[token] for counts in counts_by_page)].add(token)
    summaries_df = summarize_pages(
        table(
            spark, [(0, "http://a.example/", page) for page in pages * 2], PAGES_SCHEMA
        )
    )
    classes_df = (
        compute_token_classes(summaries_df.withColumnRenamed("host", "family"))
        .groupBy("whole")
        .agg({"token": "collect_set"})
    )
    assert sorted(sorted(tokens) for _, tokens in classes_df.collect()) == sorted(
        map(sorted, expected.values())
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rng = random.Random(10)
    pages = [make_site_page(rng, LAYOUTS["plain.example"]) for _ in range(6)]
    pages += [(pages[0][0] + f"<div class=e>{i}</div>", pages[0][1]) for i in range(6)]
    rows = [(i, "http://a.example/", page) for i, (page, _) in enumerate(pages)]
    rows += [
        (i, "http://b.example/", f"<article><p>same<p>text</article><div>{i}</div>")
        for i in range(12, 18)
    ]
    assert [row.text for row in sorted(run_extraction(spark, rows))] == [
        text for _, text in pages
    ] + ["same text"] * 6


def test_token_classes_must_be_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 20, 4: 20}
    assert all(hash_class_orders([1, 3, 4, 9, 3, 4, 2], class_by_token).values())
    assert hash_class_orders([1, 2], class_by_token) != hash_class_orders(
        [2, 1], class_by_token
    )
    assert hash_class_orders([1, 1, 2, 2], class_by_token) == {10: 0}
    interleaved_hashes = hash_class_orders([1, 3, 2, 4], class_by_token)
    assert interleaved_hashes[10] and not interleaved_hashes[20]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        (
            "<p>a &amp;lt; b &#233;&eacute; 1 < 2<p>in<b>line</b>\n\t x<br>y",
            "a &lt; b éé 1 < 2 inline x y",
        ),
        (
            '<title>t</title><script>var p = "</p>";</script><!-- <p>no --><P title="a>b">yes</P><style>p{}',
            "yes",
        ),
        (
            "<article><h1>T</h1><p>cut <a href=x>here</a> and <span class=ad>buy</span>on <a hre",
            "T cut here and on",
        ),
        (
            "</div><ul><li>one<li>two</ul><div hidden>no</div><p style='display: none'>no",
            "one two",
        ),
        (
            "<form><nav>menu</nav><div><h1>T</h1><p>whole page in a form</p></div></form>",
            "T whole page in a form",
        ),
        (
            "<div class=post><h1>T</h1><div class=body><p>one<p>two</div></div>",
            "T one two",
        ),
        (
            "<div class=post><header><h1>T</h1>by me</header><div class=body><p>one<p>two</div></div>",
            "T one two",
        ),
        (
            "<h1>T</h1><p>intro" + "<div class=part><h2>S</h2><p>text</div>" * 2,
            "T intro S text S text",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<nav>only a menu</nav>", ""),
        ("<div class=a><p>first</div><div class=b><p>other</div>", "first"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>long</p>" * 50_000, " ".join(["long"] * 50_000), id="long"),
    ],
)
def test_extracts_page_text_without_template(page, text):
    assert extract_page_text(page, {}) == text


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    expected = []
    for page in read_sample_table(small_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, jobs.page_texts(spark, small_dir).collect())) == sorted(
        expected
    )


def test_handles_nulls_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, None, "<p>a"),
        (None, "no url", "<p>b"),
        (2, "http://h/", None),
        *[(3, "http://h/", "<p>c")] * 5,
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'mine' AS host", "1 AS parts", "2 AS text"
    )
    actual = Counter(
        map(tuple, extract_main_text(pages_df, infer_templates(pages_df)).collect())
    )
    assert actual == Counter(
        (page_id, url, "mine", 1, (page or "")[3:]) for page_id, url, page in rows
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []) == []
