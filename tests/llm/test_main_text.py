"""Main text of small pages made up for the test."""

import random
import time

from barwise.llm import main_text as module
from barwise.llm.main_text import main_text, unshared


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        kept = unshared(a, b)
        assert len(kept) == len(a) - longest_common(a, b)
        rest = iter(a)
        assert all(line in rest for line in kept)


def test_markup_and_page_differencing(spark):
    declared = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/x'>Menu</a></nav><div class=\"ad\">Buy"
                "<div>now</div></div><article><h1>A &amp; B</h1><script>var t=\"</p>\";</script><p>One <b>bo</b>ld\n  line<br>two"
                "<p>caf&eacute; 1 < 2<aside>Side</aside><section class='comments'><p>Me too</section></article><footer>End")
    site = "<div><p>Our site</p><p>{}</p><p>All rights</p></div>"
    rows = [(1, "http://a.example/x", declared), (2, "http://b.example/n/1", site.format("First story")),
            (3, "http://b.example/n/2?q", site.format("Second story")), (4, "http://c.example/", "<p>Alone &nbsp; here"),
            (5, None, None), (6, "http://d.example/", ""), (7, "http://e.example/", "plain <b>text"),
            (7, "http://e.example/", "plain <b>text")]
    out = main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").coalesce(1)).collect()
    assert sorted((r.page_id, r.text) for r in out) == [
        (1, "A & B One bold line two café 1 < 2"), (2, "First story"), (3, "Second story"), (4, "Alone here"),
        (5, ""), (6, ""), (7, "plain text"), (7, "plain text")]
    assert all(r.n_chars == len(r.text) for r in out)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_and_range_borders_keep_no_shared_lines(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_PAGES", 1)
    site = "<div><p>Our site</p><p>{}</p><p>All rights</p></div>"
    rows = [(k, f"http://b.example/n/1?copy={k}", site.format("First story")) for k in range(5)]
    rows += [(9, "http://b.example/n/2", site.format("Second story"))]
    rows += [(10 * k + d, f"http://h{k}.example/{d}", site.format(f"Story {k} {d}")) for k in range(1, 7) for d in (1, 2)]
    out = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in out) == sorted(
        (i, page.split("</p><p>")[1]) for i, _, page in rows)


def test_comments_and_teasers_marked_up_as_articles():
    page = ("<div id=comments><article class=comment-body>Me too</article></div><article class='post has-comments'><p>Story"
            "<article class='comment'>Nice</article></article><li class=related><article>Next</article></li>")
    assert module.blocks(page) == (True, ["Story"])
    assert module.blocks("<div><p>Story</p></div><div id=comments><article>Me too</article></div>") == (False, ["Story"])
    # Unended menus, and layouts named after what they hold, don't hide the article.
    assert module.blocks("<nav>Menu<article>Story</article>") == (True, ["Story"])
    assert module.blocks("<div class='sidebar-right'><article>Story</article></div>") == (True, ["Story"])


def test_declared_articles_stay_whole(spark):
    page = "<article><h1>{0}</h1><p>{0} text</p><p>As we said</p></article>"
    rows = [(1, "http://a.example/1", page.format("One")), (2, "http://a.example/2", page.format("Two")),
            (3, "http://a.example/3", "<p>Three</p><p>As we said</p>")]
    out = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in out) == [
        (1, "One One text As we said"), (2, "Two Two text As we said"), (3, "Three")]


def test_site_lines_leave_declared_articles(spark, monkeypatch):
    page = "<article><h1>Title {0}</h1><p>Share this story</p><p>Text {0}</p><p>{1}</p><p>End {0}</p></article>"
    rows = [(k, f"http://a.example/{k}", page.format(k, "As we said" if k % 5 else "Once")) for k in range(10, 19)]
    # Versions of one article share most of it.
    rows += [(k, f"http://b.example/{k}", f"<article><p>One</p><p>Two</p><p>Three</p><p>Version {k}</p></article>") for k in range(20, 30)]
    for pages in (1000, 1):
        monkeypatch.setattr(module, "RANGE_PAGES", pages)
        out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert out[10] == "Title 10 Text 10 Once End 10"
        assert out[13] == "Title 13 Text 13 As we said End 13"
        assert all("Share" not in out[k] for k in range(10, 19))
        assert all(out[k] == f"One Two Three Version {k}" for k in range(20, 30))


def test_malformed_and_very_long_pages_take_linear_time():
    begin = time.process_time()
    for unended in ("<a ", "<a '", '<a "', "<script ", "</", "<!x ", "<!-- ", "<p>x"):
        module.blocks(unended * 300_000)
    a, b = ([f"{name} {k}" if k % 3 else "both" for k in range(40_000)] for name in "ab")
    assert len(unshared(a, b)) == len([line for line in a if line != "both"])
    assert time.process_time() - begin < 60
