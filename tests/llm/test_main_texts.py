"""Main texts of hand-written pages."""

import pytest

from ridgeline.llm import pages
from ridgeline.llm.pages import texts_of_host

# made-up pages, each with the text that belongs to it
PAGES = {
    '<article><h2 id="search-algorithms">Search</h2><section id="social-history"><p>How it began.</p></section></article>': "Search\nHow it began.",
    '<ul><li class="share">Share<li>Mail</ul><p>Body</p>': "Mail\nBody",
    '<ul><li class="share">Share</ul><p>Body</p>': "Body",
    '<table><tr><td class="ad">Buy<td>Cell<tr><td>Next</table><p>Body': "Cell\nNext\nBody",
    '<ul><li class="share">Share <ul><li>here<li>there</ul> now<li>Item</ul>': "Item",
    '<main><h1>Story</h1><p>It is long and has many words.</p><article class="card">Teaser</article></main>': "Story\nIt is long and has many words.",
    '<main><p class="breadcrumb">Home</p>Skip<article><h1>Story</h1>Text of the story</article></main>': "Story\nText of the story",
    '<p>One <em class="promo">sale</em> sentence.</p>': "One sale sentence.",
    '<p>One <a class="share" href="#">share</a>sentence.</p>': "One sentence.",
    '<div id="comments"><p>Me too</p></div><div class="site-footer">Contact</div><p>Text &amp; more</p>': "Text & more",
    "<nav><ul><li>Menu</ul></nav><header>Site</header><article><header><h1>Title</h1></header>Text</article><footer>End</footer>": "Title\nText",
    "<form>Name <input></form><p>First<br>line<p>Second<script>var x = '<p>';</script><!-- <p>no --> line": "First line\nSecond line",
    "": "",
    "no markup": "no markup",
    "<p>" + "word " * 50_000: ("word " * 50_000).strip(),
}


@pytest.mark.parametrize("html,text", PAGES.items(), ids=range(len(PAGES)))
def test_page(html, text):
    assert texts_of_host([html]) == [text]


def test_a_large_host_has_one_threshold(spark, monkeypatch):
    monkeypatch.setattr(pages, "GROUP_CHARS", 2_000)
    monkeypatch.setattr(pages, "GROUP_PAGES", 10)
    menu, notice = "Home News Sports Weather Culture Travel Science Contact", "This story was first printed in our weekend paper"
    # made-up pages: the menu is on all of them, the notice on fewer than a tenth, though on more in some groups
    stories = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(200)]
    rows = [(f"http://a.example/{i}", f"<p>{menu}</p><p>{story}</p>" + f"<p>{notice}</p>" * (i % 11 == 0)) for i, story in enumerate(stories)]
    # copies don't make a page's text the host's own
    rows += rows[:1] * 50
    expected = [story + f"\n{notice}" * (i % 11 == 0) for i, story in enumerate(stories)]
    expected += expected[:1] * 50
    found = pages.with_main_text(spark.createDataFrame(rows, "url string, html string").repartition(7), "text")
    assert sorted(r["text"] for r in found.collect()) == sorted(expected)
