"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import random
from html import escape

import pytest

from adsift.llm.pages import extract, main_text
from tests.llm.rows import sentence

LONG = "This sentence is long enough to be part of an article, with several words to spare."

PAGES = {
    "no article mark": (
        f"<div class='top'>My site</div><ul><li><a href=/>Home page of this site</a></li></ul><h1>A title</h1><div>{LONG}</div>"
        f"<div>Short.</div><div>{LONG}</div><div id=footer>All rights reserved</div>",
        f"A title {LONG} Short. {LONG}",
    ),
    "parts beside the text": (
        f"<header><h1>Site</h1></header><article><header><h1>T</h1><p>by someone</p></header><p>One.<aside><p>{LONG}</p></aside>"
        f"<p>Two.</p><div class='newsletter-box'>Sign up <b>now</b></div><form>Name <input></form></article>"
        f"<section id='comments'><article class='comment'><p>{LONG}</p></article></section>",
        "T One. Two.",
    ),
    "inline markup and references": (
        "<article><p>a<b>b</b>c&nbsp;&amp;lt; &#8364;&copy\n\t d<br>e<!-- <p>no</p> --></p><script>'</p>'</script>f</article>",
        "abc &lt; €© d e f",
    ),
    "open elements": ("<article><p><b>one<p>two<li>three<li class=ad>x<li>four<div class=ad><p>y</div>five", "one two three four five"),
    "broken markup": ('<article><p title="no end>a</p><p>1 < 2 <3 </p></article>', "a 1 < 2 <3"),
    "only a menu": ("<nav>Home</nav><footer>End</footer>", ""),
    "plain text": ("just  text", "just text"),
    "empty": ("", ""),
    "missing": (None, ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_main_text(case):
    page, text = PAGES[case]
    assert extract(page) == text


def test_texts_come_back_from_their_pages(spark):
    rng = random.Random(5)
    rows = []
    for number in range(60):
        texts = [sentence(rng, rng.choice([1, 5, 40])) + rng.choice(["", " & <tag>", " \u00e9"]) for _ in range(rng.randint(2, 30))]
        # Adverts stand between the paragraphs; every other page marks its article.
        body = "".join(f"<p>{escape(t)}</p>" + "<div class='ad'>Buy this today</div>" * rng.randint(0, 4) for t in [LONG, *texts, LONG])
        body = f"<article>{body}</article>" if number % 2 else f"<div>{body}</div>"
        rows.append((f"<title>t</title><nav><a>x</a></nav>{body}<footer>{LONG}</footer>", " ".join([LONG, *texts, LONG])))
    rows.append((f"<article><p>{'long ' * 200_000}</p></article>", "long " * 199_999 + "long"))
    pages = spark.createDataFrame([*rows, rows[0], (None, "")], "html string, text string")
    assert pages.where(main_text(pages["html"]) != pages["text"]).isEmpty()
    assert pages.limit(0).select(main_text(pages["html"])).isEmpty()
