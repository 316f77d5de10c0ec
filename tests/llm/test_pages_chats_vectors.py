"""Page text, preference pairs and vector search on small rows made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from meterstream.llm.metric_tree import TreeSettings, top_k
from meterstream.llm.page_text import Page, extract_pages
from meterstream.llm.preferences import format_preferences

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies, and say so at length.</div>
<article><h1>Head&nbsp;line &amp;amp; more</h1><p><b>First  block<br>goes on.<p>Second
block.</p><aside>Aside</aside><div class="ad">Buy now</div><form><button>Send</button></form></article>
<section id="comments"><p>A reader writes a comment that is longer than the article itself, and then some more words.</p></section><footer>&copy; x</footer></body></html>"""


def test_article_is_kept_and_clutter_is_not():
    assert Page(ARTICLE).text() == "Head line &amp; more\n\nFirst block goes on.\n\nSecond block."


def test_densest_part_is_found_without_semantic_elements():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(30))
    body = "".join(f"<p>Paragraph {i} has a good number of words without any link in it at all.</p>" for i in range(5))
    text = Page(f"<body><div><ul>{links}</ul></div><div><div>{body}</div></div></body>").text()
    assert text.split("\n\n") == [f"Paragraph {i} has a good number of words without any link in it at all." for i in range(5)]


def test_layout_names_are_no_clutter():
    page = '<body><div class="wrap with-sidebar"><article class="post comments-open"><p>Kept text.</p></article></div><div class="sidebar-left">Gone</div>'
    assert Page(page).text() == "Kept text."


def test_main_content_is_no_clutter_whatever_its_names():
    story = "<p>A paragraph of the story with a fair number of plain words in it.</p>"
    text = "A paragraph of the story with a fair number of plain words in it."
    pages = [
        f'<form id="f"><div class="header">Site</div><div class="page">{story}{story}</div><div class="footer">Foot</div></form>',
        f'<form id="f"><div class="header">Site</div><article>{story}{story}</article></form>',
        f'<article class="post category-social-media tag-search">{story}{story}</article>',
        f'<main><article class="post widget">{story}{story}</article></main><div class="sidebar">Side</div>',
        f'<div class="text-widget">{story}</div><div class="text-widget">{story}</div><div class="sidebar">Side</div>',
        f'<article>{story}{story}</article><div id="comments"><article class="comment">{story * 5}</article></div>',
    ]
    assert [Page(p).text() for p in pages] == [f"{text}\n\n{text}"] * len(pages)


def test_story_split_over_articles_is_whole():
    parts = [f"Part {i} of the story has a fair number of plain words in it." for i in range(7)]
    first = "".join(f"<p>{p}</p>" for p in parts[:5])
    page = f'<nav><a href="/">Menu</a></nav><main><article><h2>One</h2>{first}</article><article><h2>Two</h2><p>{parts[5]}</p></article></main><div><p>{parts[6]}</p></div>'
    assert Page(page).text() == "\n\n".join(["One", *parts[:5], "Two", parts[5], parts[6]])


def test_text_beside_the_densest_part_is_kept():
    words = "has a fair number of plain words in it, and no link at all."
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(30))
    page = f"<ul>{links}</ul><div>The intro {words}<br>It <b>also</b> goes on.<div><p>This {words}</p><p>That {words}</p></div>The end {words}</div>"
    assert Page(page).text() == f"The intro {words} It also goes on.\n\nThis {words}\n\nThat {words}\n\nThe end {words}"


def test_odd_pages(spark):
    pages = [None, "", "<", "plain text", "<p>open", "<script>x", "<!-- never closed", "<div>" * 3000 + "deep", '<p title="a>b">x</p>', "<nav>only menu</nav>", '<p>a<a title="x>b</a>', '<p>c<a href="x']
    rows = spark.createDataFrame([(i, "u", p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_pages(rows).collect()}
    assert [got[i].text for i in range(len(pages))] == ["", "", "<", "plain text", "open", "", "", "deep", "x", "", "ab", "c"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert extract_pages(rows.limit(0)).count() == 0


TURNS = "array<struct<role:string,text:string>>"


def test_preferences_share_one_prompt(spark):
    a, b, c, d = ("system", "s"), ("user", "hi"), ("assistant", "good"), ("assistant", "𝔘ad")
    pairs = [(0, [a, b, c, ("user", "thx")], [a, b, d], "k"), (1, [b, c], [b, c], "k"), (2, None, [b], "k"), (3, [b], [b, (None, None)], "k"), (4, [], [], "k")]
    rows = spark.createDataFrame(pairs, f"id int, chosen {TURNS}, rejected {TURNS}, prompt string")
    got = {r.id: r for r in format_preferences(rows).collect()}

    def text(*turns):
        return "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)

    for key, chosen, rejected, _ in pairs:
        chosen, rejected = chosen or [], rejected or []
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        r = got[key]
        assert (r.prompt_turns, r.prompt, r.chosen, r.rejected) == (n, text(*chosen[:n]), text(*chosen[n:]), text(*rejected[n:]))
        for side, mask, turns in ((r.chosen, r.chosen_mask, chosen[n:]), (r.rejected, r.rejected_mask, rejected[n:])):
            at, trained = 0, []
            for run in mask:
                trained += [side[at : at + run.chars]] * run.trained
                at += run.chars
            assert at == len(side) and trained == [t + "<|im_end|>\n" for role, t in turns if role == "assistant"]


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(600, 6)) * 0.2]
    vectors[100:300] = [vectors[100]] * 200  # one very common vector
    vectors += [None, [], [1.0, None, 0.0], [math.nan] * 6, [math.inf] * 6, [0.1, 0.2], [0.0] * 6]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 50 == 0 or i > 600):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    for settings in (TreeSettings(), TreeSettings(tree_size=150, page_size=8, query_block=7)):
        got = top_k(rows, (F.col("vec_id") % 50 == 0) | (F.col("vec_id") > 600), 5, settings)
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert top_k(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert top_k(rows.where("vec_id in (0, 1)"), F.col("vec_id") % 50 == 0).count() == 1


def test_rows_stored_again_push_out_no_neighbour(spark):
    vectors = [[1.0, 0.0], [0.9, 0.0], [0.9, 0.0], [0.5, 0.0], [0.1, 0.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    again = rows.union(rows.where("vec_id = 0")).union(rows.where("vec_id = 1")).union(rows.where("vec_id = 1")).union(rows.where("vec_id = 1"))
    got = top_k(again, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3]
