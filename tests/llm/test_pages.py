"""Main text of made-up pages with and without telling element names."""

import time

from storewatch.llm.markup import read_blocks
from storewatch.llm.wrappers import Element, infer_wrappers, main_slots, main_text

SCHEMA = "page_id long, url string, html string, wrapped string"

BLOG = """<html><head><title>T{0}</title><script>if (a<b) "</p>"</script></head><body class="has-sidebar">
<header>Site</header><div class="menu"><a href="/">Home</a></div><article><h1>Title&nbsp;{0}</h1>
<p>First  <b>bold</b>text &amp; more {0}<p>Second<br>line {0}<ul><li>one<li>two</ul>
<div class="comments"><p>Nice post {0}</p></div></article><aside>Side {0}</aside>
<form>Search <input></form><footer>Foot {0}"""
PLAIN = """<body><div class="top"><a href="/a">Link {0}</a> <a href="/b">Other {0}</a></div>
<div class="x{0}"><h2>Head {0}</h2><div>Body {0} has a good many words in it, as articles have.</div></div>
<div class="end">Same on every page</div></body>"""


def test_main_text(spark):
    rows = [(i, "https://Blog.example/a", BLOG.format(i), "x") for i in range(6)]
    rows += [(10 + i, "http://plain.example:80/b?c", PLAIN.format(i), "x") for i in range(6)]
    rows += [(20, None, None, None), (21, "http://blog.example", "", None), (21, "http://blog.example", "", None)]
    got = {r["page_id"]: r for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(6):
        assert got[i]["text"] == f"Title {i} First boldtext & more {i} Second line {i} one two"
        assert got[10 + i]["text"] == f"Head {i} Body {i} has a good many words in it, as articles have."
        assert got[i]["n_chars"] == len(got[i]["text"])
    assert got[20]["text"] == got[21]["text"] == ""
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_template_of_a_host_keeps_its_text(spark):
    news = "<body><article><p>News {0} of the day</p></article></body>"
    shop = "<body><div class='goods'><p>Lamp {0} with a long and warm description</p></div></body>"
    boxed = "<body><div class='content-sidebar-wrap'><main><p>Boxed {0}</p></main><div class='sidebar'>Side</div></div></body>"
    rows = [(i, "http://mixed.example/", news.format(i), None) for i in range(20)]
    rows += [(100 + i, "http://mixed.example/", shop.format(i), None) for i in range(2)]
    rows += [(200 + i, "http://mixed.example/", boxed.format(i), None) for i in range(2)]
    most = "<body><div class='story'><p>Story {0} " + "goes on and on " * 20 + "</p></div></body>"
    rows += [(300 + i, "http://plain.example/", most.format(i), None) for i in range(9)]
    rows += [(400, "http://plain.example/", shop.format(400), None)]
    rows += [(500 + i, "http://copies.example/", shop.format(0), None) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "News 3 of the day"
    assert got[101] == "Lamp 1 with a long and warm description"
    assert got[201] == "Boxed 1"
    assert got[301].startswith("Story 1 goes on")
    assert got[400] == "Lamp 400 with a long and warm description"
    assert got[505] == "Lamp 0 with a long and warm description"


def test_names_of_single_pages_are_no_part_of_the_template(spark):
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    page = ("<body><div id='on-{0}'><h2 id='{0}-one'>On {0}</h2><p>All about {0} and what it is good for.</p>"
            "<div>Printed on paper from our own mill</div></div></body>")
    rows = [(i, "http://slugs.example/", page.format(name), None) for i, name in enumerate(names)]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert got == {i: f"On {name} All about {name} and what it is good for." for i, name in enumerate(names)}
    assert {len(r["main"]) for r in main_slots(pages).collect()} == {3}  # its own slots, not the host's


def test_alignment_makes_optional_and_repeated_elements(spark):
    pages = ["<article><h1>a</h1><p>b</p></article>", "<article><p>c</p><p>d</p></article>",
             "<article><h1>a</h1><p>b</p><ul><li>x</ul></article>"]
    rows = [(i, "http://a.example/", page, None) for i, page in enumerate(pages)]
    [row] = infer_wrappers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row["expression"] == "<article><h1>#</>? <p>#</>+ <ul><li>#</></>?</>"


def test_order_of_alignment_does_not_change_what_is_covered():
    parts = [read_blocks(p) for p in ("<p>a</p><h2>b</h2>", "<h2>b</h2><p>a</p>", "<p>a</p><h3>c</h3>")]
    found = set()
    for order in ((0, 1, 2), (2, 1, 0), (1, 0, 2)):
        wrapper = Element.of(parts[order[0]])
        for i in order[1:]:
            wrapper.align(Element.of(parts[i]))
        found.add(frozenset(path for path, _ in wrapper.slots()))
    assert found == {frozenset({("p",), ("h2",), ("h3",)})}


def test_pages_cut_anywhere_are_read_quickly():
    page = "<body><p>Begin</p><div " + " ".join(f"data-a{i}='{i}>' b=\"x\"" for i in range(40)) + ">end</div>"
    start = time.perf_counter()
    for end in range(len(page)):
        read_blocks(page[:end])
    assert time.perf_counter() - start < 20
    assert [b.text for b in read_blocks("<p>whole</p><div class='a' id")] == ["whole"]


def test_a_rule_parts_blocks():
    assert [b.text for b in read_blocks("<div>one<hr>two</div>")] == ["one", "two"]
    assert [b.text for b in read_blocks("a < b and c > d")] == ["a < b and c > d"]
