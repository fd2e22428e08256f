"""Page texts: common layouts, odd markup, and the style tree against plain Python."""

import math
import time
from collections import Counter, defaultdict

import pytest

from chronotrack.llm import pages

SCHEMA = "page_id long, url string, html string, text string, host string, path long"


def extracted(spark, rows):
    table = spark.createDataFrame([(i, url, html, "x", "y", 1) for i, url, html in rows], SCHEMA)
    return {r.page_id: r.text for r in pages.extract_pages(table).collect()}


@pytest.mark.parametrize("html, text", [
    ('<div class="container has-sidebar"><article>own</article></div>', "own"),
    ('<div class="site sticky-header"><article>own</article></div>', "own"),
    ('<div class="header"><main>own</main></div>', "own"),
    ('<article><h2 id="related-work">Related</h2><p id="share-prices">Prices</article>', "Related Prices"),
    ("<article><figure><img><figcaption>caption</figcaption></figure><math><mi>x</mi></math></article>", "caption x"),
    ('<article>own</article><article class="comment">reader</article>', "own"),
    ('<div class="comments"><article>reader</article></div><div>own</div>', "own"),
    ('<div class="site-header">top</div><div id="main-nav">menu</div><div>own</div>', "own"),
    ('<p title="never closed>lost</p><p>own</p>', "lost own"),
    ("a</div>b<p>c<p>d", "a b c d"),
])
def test_layouts(html, text):
    assert pages.main_text(html, set()) == text


def test_deep_and_broken_pages_take_linear_time():
    start = time.monotonic()
    assert pages.main_text("<div>" * 20_000 + "deep" + "</div></span></p>" * 20_000, set()) == "deep"
    for part in ("<a href='x>", '<p b="c d e f', "<p title=\"a'>"):
        pages.main_text(part * 20_000, set())
    assert time.monotonic() - start < 20


def test_each_host_judges_its_own_menu(spark):
    """Menus without telling names, alike on the few pages of a host; and an advert inside the main element."""
    rows = [(h * 10 + i, f"http://h{h}.example/{i}", f"<div><div>menu of {h}</div><section>story {h} {i}</section></div>")
            for h in range(30) for i in range(5)]
    rows += [(1000 + i, f"http://main.example/{i}", f"<main><div>buy this</div><p>story {i} at some length</p><p>The end</p></main>") for i in range(4)]
    got = extracted(spark, rows)
    assert all(got[h * 10 + i] == f"story {h} {i}" for h in range(30) for i in range(5))
    assert all(got[1000 + i] == f"story {i} at some length The end" for i in range(4))


def test_copies_of_one_page_keep_their_text(spark):
    article = "<article><div>one story</div><div>and its end</div></article>"
    rows = [(i, "http://h.example/", article) for i in range(3)] + [(9, None, None), (10, None, ""), (10, None, "")]
    assert extracted(spark, rows) == {**{i: "one story and its end" for i in range(3)}, 9: "", 10: ""}
    assert extracted(spark, []) == {}


def test_importance_equals_plain_entropy(spark):
    page = "<div><p>{0}</p></div><section><ul>{1}</ul></section><h1>same</h1>"
    table = [(f"h{i % 3}", page.format(i // 6, "<li>x</li>" * (i % 4))) for i in range(24)] + [("alone", page.format(1, ""))]
    seen = defaultdict(lambda: (Counter(), Counter()))
    for host, html in table:
        found = pages.parse(html)
        inside = lambda n, outer: n is outer or n.parent is not None and inside(n.parent, outer)
        by_path = defaultdict(lambda: ([], []))
        for node in found.nodes[1:]:
            by_path[node.path][0].append(tuple(node.inner))
            by_path[node.path][1].append(tuple(t for n, t in found.blocks if inside(n, node)))
        for path, (layouts, texts) in by_path.items():
            for key in ((host, path), (None, path)):
                seen[key][0][tuple(layouts)] += 1
                seen[key][1][tuple(texts)] += 1

    def evenness(counts):
        n = counts.total()
        return -sum(c / n * math.log(c / n) for c in counts.values()) / math.log(n) if n > 1 else 1.0
    expected = {}
    for (host, path), counts in seen.items():
        if host is not None:
            chosen = counts if counts[0].total() > 1 else seen[None, path]
            expected[host, path] = pytest.approx(max(map(evenness, chosen)))
    got = pages.style_tree(spark.createDataFrame(table, "host string, html string")).collect()
    assert {(r.host, r.path): r.importance for r in got} == expected
