"""Main text of pages made up for these tests."""

from __future__ import annotations

import time

from rollcast.llm.html_text import extract_main_text, main_text

LONG = "A sentence that is long enough to be told from the furniture of a page, by far."
PARAGRAPH = f"{LONG} {LONG}"


def test_marked_article():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head>
    <body><header>Site</header><nav><a href="/x">Menu</a></nav><!-- <p>gone</p> --><div class="ad box">Buy</div>
    <article class="post"><header><h1>Head &amp; tail</h1></header><p><b>One&nbsp;
     two<br>three<p>A <a href="y">link</a> in it.</p><form><input>Sign</form><aside>Side</aside>
    <p>Ok.</p><section id="comments"><p>First!</p></section></article><footer>&copy; me</footer></body>"""
    assert main_text(page) == "Head & tail\nOne two three\nA link in it.\nOk."


def test_surge_and_dive_without_marked_article():
    menu = "".join(f"<div><a href='{i}'>Item {i}</a></div>" for i in range(9))
    page = f"<body>{menu}<h2>Title</h2><div>{LONG}</div><div>Short.</div><div>{LONG}</div>{menu}</body>"
    assert main_text(page) == f"Title\n{LONG}\nShort.\n{LONG}"


def test_short_paragraphs_and_menus_do_not_cut_the_article():
    short = "".join(f"<p>{word}</p>" for word in ("Yes.", "No.", "Why?", "So.", "Oh."))
    menu = "".join(f"<div><a href='{i}'>Item {i}</a></div>" for i in range(5))
    page = f"<body>{menu}<p>{PARAGRAPH}</p>{short}<p>{PARAGRAPH}</p>{menu}<p>{PARAGRAPH}</p>{menu}<p>Top</p>{menu}</body>"
    assert main_text(page) == "\n".join([PARAGRAPH, "Yes.", "No.", "Why?", "So.", "Oh.", PARAGRAPH, PARAGRAPH])


def test_marks_are_weights_only():
    siblings = f"<p>Above</p><article><p>One.</p></article><p>x</p><p>y</p><p>z</p><article><p>{PARAGRAPH}</p></article><p>Below</p>"
    assert main_text(siblings) == f"One.\n{PARAGRAPH}"
    teaser = f"<article><a href='x'>Teaser</a></article><p>a</p><p>b</p><p>c</p><div>{PARAGRAPH}</div>"
    assert main_text(teaser) == f"Teaser\n{PARAGRAPH}"


def test_names_of_wrappers_hide_no_page():
    article = f"<article><p>{PARAGRAPH}</p></article>"
    related = f"<div class='related'><article><p>{PARAGRAPH} Elsewhere.</p></article></div>"
    for tag in ("<body class='no-sidebar'>", "<div class='has-menu'>", "<form action='/'>"):
        assert main_text(f"{tag}{article}") == PARAGRAPH
        assert main_text(f"{tag}<div><p>{PARAGRAPH}</p></div>") == PARAGRAPH
    assert main_text(article + related) == PARAGRAPH


def test_comments_beside_and_inside_the_article_are_left_out():
    comment = f"<p>I do not agree. {PARAGRAPH}</p>"
    assert main_text(f"<article><p>{PARAGRAPH}</p></article><section>{comment}</section>") == PARAGRAPH
    assert main_text(f"<article><p>{PARAGRAPH}</p><div class='comments'><article>{comment}</article></div></article>") == PARAGRAPH
    assert main_text(f"<div><p>{PARAGRAPH}</p></div><div id='comments'>{comment * 5}</div>") == PARAGRAPH


def test_links_before_the_last_sentence():
    links = "".join(f"<p><a href='{i}'>Read on {i}</a></p>" for i in range(3))
    page = f"<div><p>{PARAGRAPH}</p>{links}<p>That was all.</p></div>"
    assert main_text(page) == f"{PARAGRAPH}\nThat was all."


def test_time_grows_with_the_length_of_malformed_pages():
    for part in ("<a", '<a "', "<a><div>x", "<p>x", "</b>", "<!x", "<a '\""):
        start = time.process_time()
        main_text(part * 100_000)
        assert time.process_time() - start < 30


def test_open_paragraph_ends_at_next_block():
    assert main_text("<article><p class='notice'>Sign up<p>One<b> two<p>Three</article>") == "One two\nThree"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>x"), (4, "u", "plain"), (4, "u", "<p>a < b &lt; c"),
            (5, "u", "<article>" + "<p>word</p>" * 50000), (6, "u", "<script>never closed"), (7, "u", "<")]
    out = extract_main_text(spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string"))
    got = [(r.page_id, r.text, r.n_chars) for r in out.collect()]
    assert [t for _, t, _ in got[:5]] == ["", "", "", "plain", "a < b < c"]
    assert got[5][1] == "\n".join(["word"] * 50000) and got[6][1] == "" and got[7][1] == "<"
    assert all(n == len(t) for _, t, n in got)
    assert out.limit(0).count() == 0
