"""Main text of invented pages, with and without a template of their host."""

import random
from functools import reduce

import pytest

from portolan.llm import pages


def page(k: int) -> str:
    return (
        f"<html><head><title>t{k}</title><style>p{{}}</style></head><body><div id='top-menu'><a href=x>Home</a></div>"
        f"<div><div>Welcome to this site</div><div><h1>Title {k}</h1><p>First&nbsp;part {k} &lt;b&gt; <b>bo</b>ld<br>end"
        f"<p>Second {7 * k}</div><div class='comment-list'><p>nice {k}</div><p>All prices are made up</div>"
        f"<form><p>Sign up {k}</p></form><script>'<p>no</p>'</script></body></html>"
    )


def expected(k: int) -> str:
    return f"Title {k}\nFirst part {k} <b> bold end\nSecond {7 * k}"


def test_layout_is_learnt_from_the_pages_of_a_host(spark):
    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(8)]
    rows += [(50 + k, f"http://a.example/copy/{k}", page(3)) for k in range(30)]
    rows += [(90, None, None), (91, "http://b.example/", ""), (92, "x", "plain <text> & more")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_text(df).collect()}
    texts = {k: expected(k) for k in range(8)} | {50 + k: expected(3) for k in range(30)}
    texts |= {90: "", 91: "", 92: "plain & more"}
    assert got == {k: (t, len(t)) for k, t in texts.items()}
    assert pages.extract_text(df.limit(0)).count() == 0


def test_article_elements_without_a_template():
    html = (
        "<nav>menu</nav><main><article><header><h1>H</h1></header><p>a  b</p><aside>z</aside><ul><li>1<li>2</ul></article>"
        "<article class='comment'>A long comment by a reader</article></main><footer>f"
    )
    assert pages.main_text(html, None) == "H\na b\n1\n2"


def test_a_story_outside_small_article_cards_is_kept():
    story, cards = "<p>The story goes on. " * 20, "<article><h3><a href=x>More</a></h3><p>A teaser</p></article>" * 4
    whole = "\n".join(["The story goes on."] * 20)
    for tag in ("main", "div", "article"):
        assert pages.main_text(f"<body><{tag}>{story}</{tag}><section>{cards}</section></body>", None) == whole
    assert pages.main_text(f"<body><main>{story}{cards}</main></body>", None) == whole


def test_articles_that_make_up_the_text_are_joined():
    parts = [f"Part {k} of a text in several elements" for k in range(4)]
    html = "".join(f"<article><p>{part}</p></article>" for part in parts)
    assert pages.main_text(f"<body><main><h1>Parts</h1>{html}</main></body>", None) == "\n".join(parts)
    assert pages.main_text(f"<body>{html[: html.index('Part 2')]}</body>", None) == "\n".join(parts[:2])


def test_merging_counts_votes():
    merged = reduce(pages.merged, map(pages.page_template, map(page, range(5))))
    assert merged[1][0] == ["count", 0, 5, 5]


def test_very_deep_pages_keep_their_text_in_order(spark):
    n = 5000
    deep = "".join(f"<div>a{k}" for k in range(n)) + "".join(f"b{k}</div>" for k in reversed(range(n)))
    rows = [(1, "http://deep.example/", f"<html><body>{deep}</body></html>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    words = pages.extract_text(df).first().text.split()
    assert "".join(words) == "".join(f"a{k}" for k in range(n)) + "".join(f"b{k}" for k in reversed(range(n)))


RECIPE = (
    "<h1>Dish {k}</h1><p>A dish made up for test {k}, with more words than its headings have</p><h2>Ingredients</h2>"
    "<ul><li>{k} eggs<li>Salt</ul><h2>Method</h2><p>Stir {k} times, then wait for {k} hours until all is done</p>"
    "<p><a href=x>Dish {k} in the archive</a></p>"
)


def recipe(k: int) -> str:
    return (
        f"Dish {k}\nA dish made up for test {k}, with more words than its headings have\nIngredients\n{k} eggs\nSalt\nMethod\n"
        f"Stir {k} times, then wait for {k} hours until all is done\nDish {k} in the archive"
    )


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_headings_that_recur_in_articles_stay(tag):
    layout = "<title>{k}</title><div>Our kitchen</div><ul><li><a href=x>Soups</a></ul>%s<div>Made with care</div>"
    htmls = [(layout % f"<{tag}>{RECIPE}</{tag}>").format(k=k) for k in range(12)]
    template = pages.layout(reduce(pages.merged, map(pages.page_template, htmls)))
    assert [pages.main_text(html, template) for html in htmls] == [recipe(k) for k in range(12)]


def test_code_formulas_and_names_that_only_hold_a_listed_word_stay():
    html = (
        "<article><pre>x = 1 <span class='hljs-comment'># one</span></pre><p>So <code><i class=comment>// two</i></code> and "
        "<math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math></p><div class='share-price'>Price 7</div>"
        "<p class='alert-level has-sidebar'>Level 3</p><div class='share-buttons'>Send</div><div id=ad-slot-2>Buy</div>"
        "<p>End<span class=ad> buy <span>this</span> now</span></p></article>"
    )
    assert pages.main_text(html, None) == "x = 1 # one\nSo // two and a=2\nPrice 7\nLevel 3\nEnd"


def test_pages_of_very_many_paragraphs_are_aligned():
    def long_page(k: int) -> str:
        parts = "".join(f"<p>Paragraph {j} of {k}</p>" for j in range(20_000 + k))
        return f"<title>{k}</title><body><p>Our site</p>{parts}<p>Made with care</p></body>"

    template = pages.layout(reduce(pages.merged, map(pages.page_template, map(long_page, range(4)))))
    assert pages.main_text(long_page(2), template) == "\n".join(f"Paragraph {j} of 2" for j in range(20_002))


def test_pages_are_aligned_alike_whatever_their_length():
    draw = random.Random(5)
    tail = [["p", 100 + k, 1, 1] for k in range(600)]
    for _ in range(200):
        ones, twos = (
            [[draw.choice(["p", "li", "h2"]), draw.randrange(12), 1, 1] for _ in range(draw.randrange(8))] for _ in range(2)
        )
        short = pages.aligned(ones + tail[:1], twos + tail[:1])
        assert pages.aligned(ones + tail, twos + tail)[: len(short)] == short
    assert pages.aligned([["p", 1, 1, 1], ["li", 2, 1, 1]], [["li", 3, 1, 1]]) == [(0, None), (1, 0)]


def test_both_alignments_keep_order_and_use_every_node():
    draw = random.Random(4)
    for _ in range(200):
        ones, twos = ([["p", draw.randrange(12), 1, 1] for _ in range(draw.randrange(12))] for _ in range(2))
        for one, two in ((ones, twos), (twos, ones)):
            pairs = pages.aligned(one, two)
            assert [i for i, _ in pairs if i is not None] == list(range(len(one)))
            assert [j for _, j in pairs if j is not None] == list(range(len(two)))
