"""The main text of pages made up for the tests, in layouts of many kinds."""

import itertools
import random

import pytest

from rollmill.llm import main_text

LONG = "The strip leaves the furnace at a steady heat, and the stands roll it thinner, one after the other."
MORE = "Coolers then bring it to its final heat; the coiler winds it up, and a crane takes it to the yard."
CHAT = "I worked at a mill like this for thirty years, and we never saw a coil as straight as that one was."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body><header><h1>Site</h1></header>
        <nav><ul><li><a href=/>Home</a></li><li><a href=/x>All about us</a></li></ul></nav>
        <main><article><h1>Rolling</h1><p>{LONG}</p><p>Yes.</p><p>{MORE}</p></article></main>
        <aside><p>{CHAT}</p></aside><footer>&copy; 2024 Mill</footer></body></html>""",
    "named containers": f"""<body class="home has-sidebar"><div id="page" class="site with-comments"><div class="site-header"><h1>Mill news</h1>
        <ul class="mainMenu"><li><a href="/">Home</a><li><a href="/n">News</a></ul></div>
        <div class="cookie-notice"><p>{CHAT}</p><button>Accept</button></div>
        <div class="post-content"><h1>Rolling</h1><p>{LONG}</p><div class="ad-slot"><p>{CHAT}</p></div><p>Yes.</p><p>{MORE}</p></div>
        <div id="comments"><h2>Comments</h2><article><p>{CHAT}</p></article><form><label>Name</label><input></form></div>
        <div class="footer"><p>All rights reserved.</p></div></div>""",
    "article header": f"""<body><article class="post"><header><h1>Rolling</h1></header><p>{LONG}</p><p>Yes.</p>
        <section class="related"><a href=a>{CHAT}</a></section><p>{MORE}</p><footer>Filed under: mills</footer></article>
        <section class="reader-comments"><article class="comment"><p>{CHAT}</p><p>{CHAT} {LONG}</p></article></section>""",
    "no names at all": f"""<table><tr><td><a href=a>Home</a> | <a href=b>News</a> | <a href=c>Contact</a></td></tr>
        <tr><td><h1>Rolling</h1><p>{LONG}<p>Yes.<p>{MORE}</td></tr><tr><td>&copy; 2024 Mill. All rights reserved.</td></tr></table>""",
    "unclosed": f"""<body><nav><a href="/">Home</a></nav><article><h1>Rolling</h1><p><b>{LONG}<br><p>Yes.<script>if (a < b) "</p>";</script>
        <!-- <p>{CHAT}</p> --></div><p>{MORE}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_stays(layout):
    assert main_text.main_text(LAYOUTS[layout]) == f"Rolling {LONG} Yes. {MORE}"


def test_text_is_decoded_and_spaced():
    page = "<p>a&amp;b &lt;i&gt;\n\n c<b>d</b>e<br>f&nbsp;&#233;</p><p>5 < 6 and 7 > 3</p>"
    assert main_text.main_text(page) == "a&b <i> cde f é 5 < 6 and 7 > 3"


@pytest.mark.parametrize("seed", range(30))
def test_cut_is_the_cheapest(seed):
    rng = random.Random(seed)
    n = rng.randint(1, 9)
    costs = [rng.randint(-9, 9) for _ in range(n)]
    edges = [(a, b, rng.randint(1, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.4]

    def price(kept):
        return sum(-c if k else 0 for c, k in zip(costs, kept)) + sum(w for a, b, w in edges if kept[a] != kept[b])

    assert price(main_text.minimum_cut(costs, edges)) == min(map(price, itertools.product((False, True), repeat=n)))


def test_long_pages():
    paragraphs = [f"{LONG} {i}." for i in range(20000)]
    page = "<article>" + "".join(f"<div><p>{p}</p>" for p in paragraphs)
    assert main_text.main_text(page) == " ".join(paragraphs)


def test_table_of_pages(spark):
    rows = [(1, "u", "<p>Hello there.</p>", "x", 5), (1, "u", "<p>Hello there.</p>", "x", 5), (2, None, None, "x", 5), (None, "v", "", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = main_text.extract_main_text(pages)
    assert got.columns == pages.columns
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, ""), (1, "Hello there."), (1, "Hello there."), (2, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
