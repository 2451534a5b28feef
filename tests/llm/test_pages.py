"""Extraction of main texts, on invented pages."""

import random

import pytest

from weatherline.llm import pages


def words(rng, count):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(count))


def extracted(spark, rows):
    found = pages.main_texts(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


@pytest.mark.parametrize(("page", "text"), [
    ("<title>t</title><nav><ul><li>Menu</ul></nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article><footer>f</footer>",
     "A & B\none two three\nfour"),
    ("<article><header><h1>Title</h1></header><p>x<script>var a = '</p><p>no';</script>y<style>p{}</style></p><form>Your name</form>"
     "<div class='user-comments'><p>First!</p></div></article>", "Title\nxy"),
    ("<header>Site</header><div id='cookie-banner'>We use cookies</div><main><p>a &lt;b&gt; <b>c</p><aside>More</aside></main><!-- <p>x</p>", "a <b> c"),
    ("<body class='has-sidebar'><div class='adSlot'>Buy</div><table><tr><td>1<td>2<tr><th>3</table>3 < 4<article class='comment'>Me</article>",
     "1\n2\n3\n3 < 4"),
    ("no markup", "no markup"), ("<p>cut <a hre", "cut"), ("", ""), (None, ""),
])
def test_names_decide_on_sites_of_one_page(spark, page, text):
    assert extracted(spark, [(1, "http://a.example/x", page)]) == {1: text}


def test_what_a_site_repeats_goes_and_what_differs_stays(spark):
    rng = random.Random(3)
    parts = [(words(rng, 4), words(rng, 20), words(rng, 9 + i)) for i in range(30)]
    rows = [(i, f"https://Site.example/{i}?q", f"<div><ul><li>Home<li>News</ul></div><div class=x{i}><h2>{a}</h2><p>{b}</p><p>{c}</div>"
             "<div>All rights reserved</div>") for i, (a, b, c) in enumerate(parts)]
    copies = [(40 + i, f"http://copies.example/{i}", "<div><p>The same text</p></div>") for i in range(8)]
    others = [(60, "http://other.example", rows[0][2]), (61, None, "<p>a"), (61, None, "<p>a"), (None, "//", "<p>b")]
    found = extracted(spark, rows + copies + others)
    for i, part in enumerate(parts):
        assert found[i] == "\n".join(part)
    assert {found[40 + i] for i in range(8)} == {"The same text"}
    assert found[60] == "\n".join(["Home", "News", *parts[0], "All rights reserved"])
    assert (found[61], found[None]) == ("a", "b")
    assert pages.main_texts(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING, text STRING")).count() == 0


def test_very_long_and_deep_pages(spark):
    text = words(random.Random(1), 500_000)
    found = extracted(spark, [(1, "http://a.example", f"<article><p>{text}</p></article>"), (2, "http://b.example", "<div>" * 3000 + "deep")])
    assert found == {1: text, 2: "deep"}
