"""Main text of web pages on small made-up pages, odd ones included."""

import html
import itertools
import os
import random
import re


from tidings.llm import page_text
from tidings.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, text string, host string"


def texts_of(spark, pages):
    df = spark.createDataFrame([(n, url, body, "x", "y") for n, (url, body) in enumerate(pages)], SCHEMA)
    found = {r.page_id: r for r in page_text.extract_text(df.repartition(3)).collect()}
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) and r.url == pages[n][0] for n, r in found.items())
    return [found[n].text for n in range(len(pages))]


def test_frame_lines_shared_by_neighbours_go(spark):
    frame = "<div>Our shop</div><div>Open daily</div>{}<div>Call us</div>"
    pages = [("http://s.org/news/1", frame.format("<div>First story.<br>It is long.</div>")),
             ("http://s.org/news/2", frame.format("<div>Second story.</div>")),
             ("http://s.org/news/2?copy", frame.format("<div>Second story.</div>")),
             ("http://other.org/news/1", frame.format("<div>Alone on its host.</div>")),
             (None, frame.format("No address.")), ("nowhere", frame.format("No address."))]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = texts_of(spark, pages)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[:3] == ["First story. It is long.", "Second story.", "Second story."]
    assert found[3] == "Our shop Open daily Alone on its host. Call us"
    assert found[4] == found[5] == "Our shop Open daily No address. Call us"


def test_declared_articles_stay_whole_and_declared_frame_goes(spark):
    article = ("<html><head><title>T</title><style>p{}</style></head><body class=no-sidebar><header>Site</header><nav><ul><li><a>Menu %d</a></ul></nav>"
               "<div class='ad top'>Buy %d</div><p>outside</p><article><header><h1>Head\n line</h1></header><p><b>Same &amp; bold.<br><p>x<i>y</i>z &lt;b&gt; &eacute;&#233;"
               "<p class=notice>Notice<div>After <span hidden>no</span> it</div><form>Your name</form><script>a = '<p>no</p>'</script><!-- no -->"
               "<section id=comments><p>A reader</section></article><footer>&copy; %d</footer>")
    pages = [(f"http://a.com/{n}", article % (n, n, n)) for n in range(4)] + [("http://a.com/5", None), ("http://a.com/6", ""), ("http://a.com/7", "<p>cut &am")]
    found = texts_of(spark, pages)
    assert found[:4] == ["Head line Same & bold. xyz <b> éé After it"] * 4
    assert found[4:] == ["", "", "cut &am"]
    assert page_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (rng.choices("uvwxyz", k=rng.randint(0, 9)) for _ in range(2))
        kept = sorted(page_text.shared_lines(a, b))
        rest = iter(b)
        assert all(a[n] in rest for n in kept)
        best = max(k for k in range(len(a) + 1) for pick in itertools.combinations(a, k)
                   if all(x in it for it in [iter(b)] for x in pick))
        assert len(kept) == best


def test_landed_articles_equal_their_markup(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "pages")
    want = {}
    for r in pages.collect():
        inner = re.search(r"(?s)<article>(.*)</article>", r.html)[1]
        want[r.page_id] = " ".join(html.unescape(re.sub(r"</?(?:h1|p|b|br)>", lambda m: "" if "b>" in m[0] else " ", inner)).split())
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == want and len(got) >= 50
