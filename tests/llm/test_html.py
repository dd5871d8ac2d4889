"""Main text of pages: an exact expected text for each page, all made up for the tests."""

from __future__ import annotations

import re
import time
from html import unescape

from kegstack.llm.html import extract_text, main_text, page_texts

LONG = "A sentence that is long enough to count as running text, with commas and all. " * 3


def test_article_without_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="home menu">
    <header>Site</header><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>Title &amp; more</h1></header><p><b>First&nbsp;<i>block</i><br> goes
    on<p>{LONG}</p><p>Short.</p><div class="ad">Buy</div><ul><li>one<li>two</ul><form>Mail <input></form></article>
    <section id="comments"><article>Nice post, thanks for sharing it with us all today.</article></section>
    <aside>Side</aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title & more", "First block goes on", LONG.strip(), "Short.", "one", "two"]


def test_pages_without_article_element():
    links = "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(9))
    page = f"<body><div><ul>{links}</ul></div><div class=post><h2>Head</h2><p>{LONG}</p><p>End.</p></div></body>"
    assert main_text(page) == f"Head\n{LONG.strip()}\nEnd."
    assert main_text("plain text only") == "plain text only"
    assert main_text("<p>a &lt;b&gt; &#233;") == "a <b> é"
    assert main_text("") == "" and main_text("<nav>x</nav>") == "" and main_text("<script>never closed") == ""
    assert main_text("<article>" + "<p>word</p>" * 20_000 + "</article>") == "\n".join(["word"] * 20_000)


def test_short_sections_beside_a_long_one():
    texts = ["A short section of the same text.", LONG * 6, "Another short one, after it.", "The end of it."]
    links = "<div><ul><li><a href=/a>Section one</a><li><a href=/b>Section two</a></ul></div>"
    for tag in ("div", "section"):
        parts = "".join(f"<{tag}><p>{t}</p></{tag}>" for t in texts)
        for page in (f"<article>{parts}</article>", f"<main>{parts}</main>", f"<div>{parts}{links}</div>"):
            assert main_text(f"<body>{links}{page}<div>Made by us</div></body>").split("\n") == [t.strip() for t in texts]
    cells = "".join(f"<tr><td>{t}</td></tr>" for t in texts)
    assert main_text(f"<body><article><table>{cells}</table></article></body>").split("\n") == [t.strip() for t in texts]
    between = [f"Part {i}." for i in range(9)]
    apart = "".join(f"<div>{t}</div>" for t in [LONG, *between, LONG])
    assert main_text(f"<body>{apart}</body>").split("\n") == [LONG.strip(), *between, LONG.strip()]


def test_wrappers_named_like_furniture():
    article, comments = f"<p>{LONG}</p><div class=share>Share</div>", f"<section id=comments><article>{LONG}</article></section>"
    for page in (
        f"<div class='layout with-sidebar'><div>{article}</div></div>",
        f"<article class='post has-comments'>{article}</article>",
        f"<article class='post social'>{article}</article>{comments}",
        f"<div class=sidebar-layout><article>{article}</article>{comments}</div>",
        f"<div id=search-page><main class=menu>{article}</main></div>{comments}",
        f"<main><div class=sidebar-layout><article>{article}</article></div></main>",
        f"<div class=post>{article}</div>{comments}",
    ):
        assert main_text(f"<body><div class=sidebar>Side</div>{page}</body>") == LONG.strip()


def test_whole_table(spark, sf0001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    got = page_texts(spark, sf0001).collect()
    assert len(got) == len(html)
    for r in got:
        article = re.search(r"(?s)<article>(.*)</article>", html[r.page_id])[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_nulls_and_no_rows(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>hi", "y")], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_text(df).collect()) == ["", "hi"]
    assert extract_text(df.limit(0)).collect() == []


def test_page_inside_a_form():
    text = "A long paragraph about barley, water and yeast, with enough words to be the article. " * 3
    login = "<form><label>Name</label><input></form>"
    for inner in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<div><p>{text}</p><p>{text}</p></div>"):
        assert main_text(f"<body><form action='/page'>{inner}</form></body>").startswith(text.strip())
    assert main_text(f"<body>{login}<article><p>{text}</p></article></body>") == text.strip()


def test_deep_and_unclosed_elements_take_linear_time():
    for tag in ("div", "b", "article", "main", "section", "p"):
        start = time.monotonic()
        assert "words" in main_text("<body>" + f"<{tag}>some plain words here " * 100_000 + "</i></p>" * 1000)
        assert time.monotonic() - start < 60
