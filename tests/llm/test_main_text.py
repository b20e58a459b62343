"""Main text of pages: the parser on broken markup, gradients, held-out composed pages and pages written by hand."""

from __future__ import annotations

import numpy as np

from sparkmine.llm import block_labeller as bl
from sparkmine.llm.html_blocks import page_blocks
from sparkmine.llm.page_layouts import Composer

# Made up for the test.
PAGE = """<!doctype html><html><head><title>Rivers</title><style>p{}</style></head><body>
<div class="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<header><a href="/">River News</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Sport</a></ul></nav>
<article><h1>The  river&nbsp;rose</h1><p>Rain fell &amp; fell, for <b>nine</b> days,<br>and the
 lower bridge closed.<p>Nobody was hurt.<script>var p = "<p>no</p>";</script><h2>What now</h2>
<ul><li>Stay away from the banks.<li>Call the town hall.</ul></article>
<section class="comments"><h3>Comments</h3><p>Anna says: I saw it from my window, it was quite a sight.</p></section>
<footer>&copy; River News</footer>"""


def test_blocks_of_broken_markup():
    texts = lambda html: [b.text for b in page_blocks(html)]
    assert texts(None) == texts("") == texts("<p> <br>&nbsp;</p>") == []
    assert texts("a &lt;b&gt; <i>c</i>d<br/>e<p>f<p>g</div>h") == ["a <b> cd e", "f", "g", "h"]
    assert texts("<td>1<td>2</table></b>3 < 4<!-- x --> &#x20AC;") == ["1", "2", "3 < 4 €"]
    inner = page_blocks('<main id="Top-News"><p>x <a href="#">yy</a></main><p>z')
    assert inner[0].path == ("main top news", "p") and inner[0].linked == 0.5 and inner[1].path == ("p",)


def test_gradients_match_finite_differences():
    composer, model = Composer(4), bl.BlockLabeller(2)
    made = [composer.page() for _ in range(3)]
    pages, marks = bl.Inputs([page_blocks(h) for h, _ in made]), np.concatenate([m for _, m in made]).astype(float)
    grads = model.gradients(pages, marks)[1]
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-5, -2e-5):
            model.weights[name][at] += step
            losses.append(model.gradients(pages, marks)[0])
        model.weights[name][at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - grad[at]) < 1e-6, name


def test_blocks_of_unseen_pages_are_labelled():
    composer = Composer(77)
    made = [(page_blocks(h), m) for h, m in (composer.page() for _ in range(500)) if m]
    assert all(len(b) == len(m) for b, m in made)
    right = (bl.learn().logits(bl.Inputs([b for b, _ in made])) > 0) == np.concatenate([m for _, m in made])
    assert right.mean() > 0.99


def test_article_of_a_page(spark):
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, "<nav><a href='/'>Home</a></nav>")], "page_id int, html string")
    got = {r[0]: r[1] for r in rows.select("page_id", bl.main_text(spark, bl.learn())).collect()}
    assert got[1].split("\n") == [
        "The river rose", "Rain fell & fell, for nine days, and the lower bridge closed.", "Nobody was hurt.", "What now",
        "Stay away from the banks.", "Call the town hall."]
    assert got[2] == "" and got[3] == ""


def test_very_long_pages_lose_nothing():
    paragraphs = [f"Line {k} of the story goes on." for k in range(40_000)]
    html = "<article>" + "".join(f"<p>{p}" for p in paragraphs) + "</article><footer>© x</footer>"
    assert bl.main_texts(bl.learn(), [html, ""])[0].split("\n") == paragraphs
