"""Main texts of web pages; all pages are made up for the test."""

from __future__ import annotations

import random
from functools import cache

import pytest

from parcelrisk.llm.pages import main_texts, matched
from parcelrisk.llm.queries import page_texts

SCHEMA = "tree string, html string, url string, page_id long, blocks string"


def texts(spark, pages: list[tuple[int, str | None, str | None]]) -> dict[int, str]:
    rows = [("x", html, url, i, "x") for i, url, html in pages]
    out = main_texts(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["page_id", "url", "text"]
    found = [(r["page_id"], r["text"]) for r in out.collect()]
    assert len(found) == len(rows)
    return dict(found)


def one(spark, html: str | None) -> str:
    return texts(spark, [(1, "http://a.example/x", html)])[1]


SURROUNDED = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><div class="cookie-notice">We use cookies</div>
<header><h1>Site</h1><nav><ul><li><a href="/">Home</a></ul></nav></header>
<div class="page-with-sidebar"><main><article><header><h1>Title &amp; more</h1></header>
<p>One <b>bold</b>
 word<br>next<p>Two&nbsp;&lt;p&gt; caf&eacute &am<ul><li>a<li>b</ul><div class="adBox">Buy</div><form><label>Name</label><input></form>
<section id="comments"><article class="comment-1"><p>First!</article></section></article></main><aside>Links</aside></div>
<script>document.write("<p>no</p>")</script><footer>&copy; us</footer>"""


def test_surroundings_go_and_blocks_stay_in_order(spark):
    assert one(spark, SURROUNDED) == "Title & more\nOne bold word next\nTwo <p> café &am\na\nb"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""), ("", ""), ("plain  text", "plain text"), ("<article></article><p>outside", ""), ("<nav>menu</nav>", ""),
        ("<p>a</p>b<hr>c<div>d", "a\nb\nc\nd"), ("</div></p>x<!-- no --><br/>y", "x y"), ("<p hidden>no</p><p style='display: none'>no</p><p>yes", "yes"),
        ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"), ("a < b & c", "a < b & c"),
    ],
)
def test_small_and_broken_pages(spark, html, text):
    assert one(spark, html) == text


def test_deep_and_long_pages_are_read_whole(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>" + "word " * 100_000
    assert one(spark, deep) == "deep\n" + "word " * 99_999 + "word"


def page(title: str, paragraphs: list[str], extra: str = "") -> str:
    return f"<body><div class=x1>Daily Planet</div>{extra}<div class=x2><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}<p>Read more in our app</p></div>"


def test_texts_that_a_host_repeats_are_its_template(spark):
    # One page in three has another part before the text, so its tree must be aligned.
    pages = [(i, f"http://News.example/{i}", page(f"Title {i}", [f"Story {i} is long enough", "Yes"][: 1 + i % 2], "<div class=x9>Hot</div>" if i % 3 == 0 else "")) for i in range(12)]
    other = (99, "http://other.example/", page("Title", ["Story"]))
    found = texts(spark, [*pages, other])
    assert found[1] == "Title 1\nStory 1 is long enough\nYes"
    assert found[6] == "Hot\nTitle 6\nStory 6 is long enough"
    assert found[99] == "Daily Planet\nTitle\nStory\nRead more in our app"


def test_copies_of_one_article_make_no_template(spark):
    pages = [(i, f"http://news.example/{i}", "<article><h1>Same</h1><p>The same story everywhere</p></article>") for i in range(40)]
    assert set(texts(spark, pages).values()) == {"Same\nThe same story everywhere"}


def test_repeated_rows_unreadable_urls_and_empty_table(spark):
    assert texts(spark, []) == {}
    html = "<p>Text</p>"
    rows = [("x", html, url, 3, "x") for url in (None, "", "no url", "http://[", "http://a.example", "http://a.example")]
    assert [r["text"] for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()] == ["Text"] * 6


def test_query_counts_code_points(spark, tmp_path):
    spark.createDataFrame([("x", "<p>é😀", "u", 1, "x")], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert [tuple(r) for r in page_texts(spark, str(tmp_path)).collect()] == [(1, "u", "é😀", 2)]


def test_matching_is_as_large_as_any():
    rng = random.Random(2)

    def tree(n):
        return [-1] + [rng.randrange(i) for i in range(1, n)], [""] + [rng.choice("ab") for _ in range(1, n)]

    for _ in range(60):
        (p, a), (q, b) = tree(rng.randrange(1, 9)), tree(rng.randrange(1, 9))

        @cache
        def best(x: tuple, y: tuple) -> int:
            """Most pairs between two lists of sibling subtrees."""
            if not x or not y:
                return 0
            skipped = max(best(x[1:], y), best(x, y[1:]))
            if a[x[0]] != b[y[0]]:
                return skipped
            below = [tuple(i for i in range(1, len(up)) if up[i] == at) for up, at in ((p, x[0]), (q, y[0]))]
            return max(skipped, 1 + best(*below) + best(x[1:], y[1:]))

        pairs = matched(p, a, q, b)
        assert len(pairs) == best((0,), (0,)) and pairs[0] == 0
        assert all(a[i] == b[j] and (i == 0 or pairs[p[i]] == q[j]) for i, j in pairs.items())
