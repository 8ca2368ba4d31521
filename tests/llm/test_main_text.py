"""Main text of made-up web pages."""

import numpy as np
import pytest

from changerisk.llm.main_text import MAIN, extract_text, page_blocks

WORDS = "river stone light under over seven house green walks slowly maybe cloud".split()
LEGAL = "All prices include tax. We keep small files on your device to count visits."


def prose(seed, n=40):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def article(html):
    return "\n\n".join(text for state, text in page_blocks(html) if state == MAIN)


@pytest.mark.parametrize("html,want", [
    ("<body><nav>Home</nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>four&nbsp;five</article><footer>x</footer>",
     "A & B\n\none two three\n\nfour five"),
    ("<article><header><h2>Title</h2><p>by someone</p></header><p>text</p><aside>aside</aside><p>more</p></article>",
     "Title\n\ntext\n\nmore"),
    ("<main><form>name <input></form><div class='ad'>buy</div><p>a</p><script>'</p><p>no'</script><!-- <p>no --><p>b < c</p></main>",
     "a\n\nb < c"),
    ("<article class='post'>text<section id=comments><article class='comment'>reply</article></section></article><p>out</p>", "text"),
    ("<div class='with-sidebar'><article><div><div>deep</div>er</div></article></div>", "deep\n\ner"),
    ("<article><div class='cookie-notice'><div>we</div> use</div><p>kept</p><ul><li>1</li><li>2</ul></article", "kept\n\n1\n\n2"),
    ("<head><title>no</title></head><article><p title='a > b'>yes</p><p>cut off <a hre", "yes\n\ncut off"),
    ("", ""), (None, ""), ("plain & simple", ""),
])
def test_an_article_is_cut_by_its_markup(html, want):
    assert article(html) == want


def test_text_that_other_pages_of_the_host_repeat_goes(spark):
    """Pages that mark no article: only the suffix order tells their text from what surrounds it."""
    def page(seed):
        return f"<div>Start Shop Help Jobs Contact Press About</div><div>{prose(seed)}</div><div>short {seed}</div><div>{LEGAL}</div>"

    rows = [(i, f"https://Shop.example/{i}?a", page(i), "old") for i in range(40)]
    rows += [(100, "http://other.example/", f"<div>{LEGAL}</div>", "old"),  # only page of its host that says so
             (101, "http://copy.example/1", f"<article><p>{prose(7)}</p></article><p>{LEGAL}</p>", "old"),
             (102, "http://copy.example/2", f"<article><p>{prose(7)}</p></article><p>{LEGAL}</p>", "old"),
             (103, None, "<p>no address</p>", None), (104, "nothing", None, "old"), (105, "http://other.example/", "", "old"),
             (0, "https://Shop.example/0?a", page(0), "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages).collect()
    assert len(got) == len(rows)
    text = {r["page_id"]: r["text"] for r in got}
    assert [text[i] for i in range(40)] == [f"{prose(i)}\n\nshort {i}" for i in range(40)]
    assert text[100] == LEGAL
    assert text[101] == text[102] == prose(7)  # a copied article stays whole
    assert (text[103], text[104], text[105]) == ("no address", "", "")
    assert {r["n_repeated"] for r in got if r["page_id"] in (101, 102)} == {len(LEGAL.split()) + 1}
    assert extract_text(pages.limit(0)).count() == 0
