"""Wrappers and the main text they lead to. All pages here are made up for the tests."""

from __future__ import annotations

import random

from semlake.llm.wrappers import Page, extract_main_text, infer_wrappers

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/a">Menu</a></li><li><a href="/b">More</a></li></ul></nav><!-- ad 1 -->
<div class="ad">Buy this</div><article><h1>Title %(n)s</h1><p><b>Bold &amp; <i>bright</i>
 text %(n)s.<br><p>Second&nbsp;one.</p>%(more)s<aside>Elsewhere</aside><div class="comments"><p>First!</p></div>
<p>All rights reserved.</p></article><footer>&copy; Site</footer></body></html>"""
PLAIN = """<body><div class="cookie-notice">We use cookies</div><div id="x">Same on all pages</div><div><p>Story %d</p></div></body>"""


def test_wrapper_of_a_host(spark):
    page = "<body><h1>Site</h1><ul>{}</ul>{}<div>Story {}</div><article>In here</article></body>"
    pages = [page.format("<li>x" * (i + 1), "<p>Now and then</p>" * (i % 2), i) for i in range(4)]
    rows = [("a", html) for html in pages + pages] + [("b", pages[0])]
    found = infer_wrappers(spark.createDataFrame(rows, "host string, html string")).collect()
    slot = {text: f"{Page(pages[1]).slots[element]:016x}" for element, text in Page(pages[1]).blocks}
    got = {r["slot"]: (r["optional"], r["repeated"], r["template"]) for r in found if r["host"] == "a"}
    assert got == {slot["Site"]: (False, False, True), slot["x"]: (False, True, False), slot["Now and then"]: (True, False, False),
                   slot["Story 1"]: (False, False, False)}


def test_many_layouts_and_deep_pages(spark):
    rng = random.Random(3)
    layout = lambda i: "".join(f"<{tag}>part {i}" + f"</{tag}>" * rng.randrange(2) for tag in rng.choices(["div", "section", "ul", "li", "p", "table"], k=25))
    rows = [(i, "http://many.example/", f"<body>{layout(i)}<p>Site</p></body>") for i in range(5000)]
    rows.append((5000, "http://deep.example/", "<div>" * 30_000 + "<p>Deep</p>" + "</section></div>" * 40_000 + "<div>word" * 30_000))
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(texts) == 5001 and all(texts[i].count(f"part {i}") == 25 for i in range(5000))
    assert texts[5000] == "Deep" + "\n\nword" * 30_000


def test_main_text_of_odd_pages(spark):
    page = lambda n, more="": PAGE % {"n": n, "more": more}
    text = lambda n, more="": f"Title {n}\n\nBold & bright text {n}.\n\nSecond one.{more}\n\nAll rights reserved."
    table = {
        1: ("http://a.example/1", page(1), text(1)),
        2: ("http://a.example/2", page(2, "<ul><li>One<li>Two</ul>"), text(2, "\n\nOne\n\nTwo")),
        3: ("http://a.example/2", page(2, "<ul><li>One<li>Two</ul>"), text(2, "\n\nOne\n\nTwo")),
        4: ("https://b.example", None, ""),
        5: (None, "", ""),
        6: (None, "no markup at all", "no markup at all"),
        7: ("http://a.example/3", page(3)[:page(3).index("Second") + 4], "Title 3\n\nBold & bright text 3.\n\nSeco"),
        8: ("http://long.example/", page(8, "<p>word</p>" * 20_000), text(8, "\n\nword" * 20_000)),
    } | {n: (f"http://plain.example/{n}", PLAIN % n, f"Story {n}") for n in range(10, 14)}
    pages = spark.createDataFrame([(i, u, h, "clash") for i, (u, h, _) in table.items()], "page_id long, url string, html string, host string")
    rows = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {i: t for i, (_, _, t) in table.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    assert extract_main_text(pages.limit(0)).count() == 0


def test_copies_and_rare_slots_are_no_template(spark):
    """Three copies of a page without an article, and a heading that only three of a host's pages have."""
    pages = [(i, "http://copies.example/", "<body><h1>Title</h1><p>Story</p></body>", "Title\n\nStory") for i in range(3)]
    pages += [(i, "http://rare.example/", f"<body>{'<h2>News</h2>' * (i < 13)}<p>Story {i}</p></body>",
               "News\n\n" * (i < 13) + f"Story {i}") for i in range(10, 20)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, wanted string")).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {i: text for i, _, _, text in pages}


def test_names_and_forms_around_the_main_text_keep_it():
    article = '<article><p>Story</p><div class="comments">First!</div></article>'
    plain = '<div><p>A long story</p></div><div class="ad">Buy</div>'
    beside = '<div class="related"><article>More</article></div>'
    for text, pages in {
        "Story": [f'<body class="has-sidebar">{article}</body>', f'<div class="content no-comments">{article}</div>',
                  f'<body class="sidebar"><form>{article}</form>{beside}</body>'],
        "A long story": [f"<body><form>{plain}</form></body>", f'<body class="sidebar">{plain}</body>'],
    }.items():
        for page in pages:
            assert Page(page).main_text(set()) == text
    page = '<body><p class="no-comments">One</p><p>Two and more</p></body>'
    assert Page(page).main_text(set()) == "One\n\nTwo and more"


def test_comments_and_adverts_go_and_boxes_in_the_article_stay():
    names = ["comment", "ad", "reader-comments", "user-comments", "comment-section", "post-comments", "adsbygoogle", "article-sidebar",
             "disclaimer-notice", "top_ad_2"]
    for name in names:
        assert Page(f'<article><p>Story</p><div class="{name}">Out</div></article>').main_text(set()) == "Story"
        assert Page(f'<article><p>A story</p></article><article class="{name}">Out</article>').main_text(set()) == "A story"
    assert Page('<article><p>Story</p><div class="widget"><p>goes on</p></div></article>').main_text(set()) == "Story\n\ngoes on"
