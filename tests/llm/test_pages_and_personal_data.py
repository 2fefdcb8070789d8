"""Main text of made-up pages, and personal data against Python's patterns.
All names and numbers are made up for the tests."""

import hashlib
import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from skyfact.llm import personal_data
from skyfact.llm.html_extraction import extract_text, main_path, page_main_texts, page_texts
from tests.conftest import data_root

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="menu-open">
<nav><ul><li><a href="/">Home</a></ul></nav><div class="ad-box2">Buy now</div><div id=top-notice>We use cookies</div>
<div class="post n17"><h1>A &amp; B</h1><p>One
 two<br>three <b>bold<p>Four &lt;five&gt; &amp<ul><li>x<li>y</ul><script>var t="</p>";</script><!-- <p>no</p> -->
<form><input name=q>Search</form><table><tr><td>c</td><td>d</td></tr></table></div>
<section class="comments"><p>First!</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    want = "A & B\nOne two three bold\nFour <five> &\nx\ny\nc d"
    assert main_path(PAGE) == "html body.menu-open div.post.n"
    assert extract_text(PAGE, main_path(PAGE)) == extract_text(PAGE, "html body div.gone") == want


def test_a_wrapper_named_like_an_aside_keeps_its_article():
    text = "Words of the article. " * 9
    for wrapper in ('class="layout has-sidebar"', 'id="search-page"', "class=with-nav"):
        for tag in ("article", "main", "div"):
            page = f"<body><div {wrapper}><div class=sidebar>More</div><{tag}><p>{text}</{tag}></div><p class=ad>Buy</p></body>"
            assert extract_text(page, main_path(page)) == text.strip()
    page = f"<body><div class=post><p>Short post</div><div class=comments><article>{text}</article></div></body>"
    assert extract_text(page, main_path(page)) == "Short post"


def test_heading_and_lead_beside_the_longest_part_stay():
    text = "Words of the article. " * 9
    page = f"<body><div class=post><h1>Title</h1><div class=lead>Lead</div><div class=body><p>{text}</div></div><div>Legal</div></body>"
    assert extract_text(page, main_path(page)) == f"Title\nLead\n{text.strip()}"
    page = f"<body><h1>Title</h1><div class=body><p>{text}</div></body>"
    assert extract_text(page, main_path(page)) == f"Title\n{text.strip()}"


def test_article_keeps_its_title_and_sections():
    inner = (
        "<header class=entry-header><h1>Title</h1></header><h2 id=related-work>Related</h2><p>One</p><section id=search><p>Two</section>"
        "<table><tr><th>Name</th><th>Age</th></tr><tr><td>Al</td><td>9</td></tr></table><div class=ad>Buy</div><footer>Tags</footer>"
    )
    want = "Title\nRelated\nOne\nTwo\nName Age\nAl 9"
    for page in (f"<body><header>Site</header><article>{inner}</article>", f"<body><nav>Menu</nav><div><main>{inner}</main></div>"):
        assert extract_text(page, main_path(page)) == want
    page = "<body><div class=post><h2 id=search>Find</h2><p>" + "Text. " * 30 + "</p></div><div id=search>Search</div>"
    assert extract_text(page, main_path(page)).startswith("Find\nText.") and "Search" not in extract_text(page, main_path(page))


@pytest.mark.parametrize("tag", ["<div>x", "<div class=sidebar>x", "<b>x</i>", "<b><p>x", "<ul><li>x", "<article><div class=ad>x"])
def test_time_grows_with_unclosed_elements(tag):
    def seconds(n):
        start = time.process_time()
        extract_text(tag * n, main_path(tag * n))
        return time.process_time() - start

    assert seconds(20_000) < 10 * max(seconds(5_000), 0.1)


def test_given_pages(spark):
    folder = f"{data_root()}/sf0.01"
    got = {r.page_id: r for r in page_main_texts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = r.html[r.html.index("<article>") : r.html.index("</article>")]
        lines = re.split(r"</?(?:p|h1|article)>", article)
        lines = [" ".join(unescape(re.sub(r"<[^>]*>", " ", line)).split()) for line in lines]
        assert got[r.page_id].text == "\n".join(filter(None, lines))
        assert got[r.page_id].n_chars == len(got[r.page_id].text)


def test_hosts_agree_on_a_container(spark):
    def page(article):
        return f'<body><div class="x">{"Long legal text. " * 5}</div><div class="y{len(article)}"><p>{article}</p></div></body>'

    rows = [(i, "http://h/a", page("words " * 200)) for i in range(5)] + [(9, "http://h/b", page("short"))]
    rows += [(10, None, None), (11, "no url", "<p>plain"), (12, "http://h/c", ""), (13, None, "<" * 3000 + "a='"), (14, None, "<p>x" * 20_000)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "short" and got[0] == ("words " * 200).strip()
    assert (got[10], got[11], got[12]) == ("", "plain", "") and got[14] == "\n".join(["x"] * 20_000)
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s)),
        "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if valid[kind](m.group())
    ]


ODD = [
    None, "", "é🙂 a.b@c.de, x@y @z a@b.c.d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1 1.2.3.99999999999999999999999",
    "4111 1111-1111 1111 4111111111111112 0000000000000", "+1 (555) 010-9999 +12 +1.2.3.4.5.6.7.8.9 ++49 30 123456-", "4111111111111111 " * 2000,
    "a@b.c_d@e.f a@b.c.+x@y.z-@q.r@@s.t@u.v.w", "1.2.3.4.5.6.7.8.9.10.11 1.2.3.45.6.7.8..9.9.9.9",
]


def test_strict_patterns(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_root()}/odd/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], docs.schema)
    monkeypatch.setattr(personal_data, "read_table", lambda *_: docs.union(odd))
    texts = {r.doc_id: r.text or "" for r in docs.union(odd).collect()}
    rows = personal_data.document_personal_data(spark, "").collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_search(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (want, r.spans)
        assert r.spans.split(",")[: len(want)] == (want or r.spans.split(",")[:0])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in personal_data.KINDS]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_very_long_runs(spark):
    """A made-up embedded image, digits and dots with an address at the end."""
    texts = ["x1+" * 300_000 + " @ a@b.cd", "7" * 900_000 + " 1.2.3.4", "1.1" * 3_000 + "@", "." * 900_000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    start = time.time()
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s.start for s in got[0].email] == [900_003] and [s.start for s in got[1].ip] == [900_001]
    assert time.time() - start < 120


@pytest.fixture
def fitted(monkeypatch):
    """The number of rows of each fit."""
    fitted = []

    class Recorded(personal_data.GBTClassifier):
        def _fit(self, rows):
            fitted.append(rows.count())
            return super()._fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorded)
    return fitted


def test_trees_learn_from_a_small_table(spark, fitted):
    rows = [(i, f"Call +49 30 55501{i:02} before 2024-03-{i % 28 + 1:02}.") for i in range(60)]
    personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(fitted) == 1 and 60 < fitted[0] < 100


def test_trees_learn_from_every_labelled_proposal(spark, fitted):
    """Made-up phone numbers and dates, 48,000 in all; a third is held out."""
    text = F.format_string("Call +49 30 555%05d before 2024-03-%02d.", "id", F.col("id") % 28 + 1)
    personal_data.find_personal_data(spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text"))).collect()
    assert len(fitted) == 1 and 31_000 < fitted[0] < 33_000


def test_finds_a_common_format_that_no_pattern_confirms(spark):
    phones = [(i, f"Call +49 30 55501{i:02} before 2024-03-{i % 28 + 1:02}.") for i in range(60)]
    others = [(i, f"Call 0049 30 5501{i:02} before 2024-03-{i % 28 + 1:02}.") for i in range(60, 99)]
    found = personal_data.find_personal_data(spark.createDataFrame(phones + others, "doc_id long, text string")).collect()
    texts = dict(phones + others)
    assert {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.likely] for r in found} == {
        i: [f"0049 30 5501{i:02}"] if i >= 60 else [] for i in texts
    }
