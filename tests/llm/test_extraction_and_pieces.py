"""Page text on hand-made pages; exact round trips of piece ids."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from quarry.llm.extraction import Page, extract_text
from quarry.llm.pieces import decode_ids, encode_texts, transducer

ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy &amp; save</div>'
    "<article><h1>Head  &amp;\n line</h1><p><b>One<br><p>Two &lt;b&gt; &eacute;</p>%s</article>"
    '<div id="comments"><p>First!</p></div><footer>&copy; me</footer>'
)


def test_main_text(spark):
    long = "word " * 60_000
    pages = {
        "http://a.test/1": (ARTICLE % "", "Head & line\nOne\nTwo <b> é"),
        "http://a.test/2": (ARTICLE % '<aside>x</aside><p>Three</p><p cla', "Head & line\nOne\nTwo <b> é\nThree"),
        "http://a.test/3": (ARTICLE % f"<p>{long}</p>", f"Head & line\nOne\nTwo <b> é\n{long.strip()}"),
        "http://a.test/4": ("<div class='main'><p>Alone &amp", "Alone &"),
        "http://b.test/": ("plain text", "plain text"),
        "b": ("", ""),
        None: (None, ""),
    }
    rows = [(u, h, "old", "x") for u, (h, _) in pages.items()]
    frame = spark.createDataFrame(rows + rows[:1], "url string, html string, text string, path string")
    got = extract_text(frame).collect()
    assert len(got) == len(rows) + 1
    assert {r.url: r.text for r in got} == {u: t for u, (_, t) in pages.items()}
    assert extract_text(frame.limit(0)).count() == 0


LONG = "A sentence of the body. " * 40
BODY = f"<p>{LONG}</p>"
ENTRY = f'<div class="entry-content">{BODY}</div>'
MENU = '<nav><a href="/">Home</a></nav><div><a href="/a">Skip to the content</a></div>'


def page_text(source: str) -> str:
    return Page(source).text([])


@pytest.mark.parametrize(
    "source",
    [
        f"<article><h1>Title</h1>{ENTRY}<section><p>Last.</p></section></article>",
        f'<article><header class="entry-header"><h1>Title</h1></header>{ENTRY}<div>Last.</div></article>',
        f"<main><h1>Title</h1><article>{ENTRY}</article><p>Last.</p></main>",
        f'<main><div class="intro">Title</div>{ENTRY}<p>Last.</p></main>',
        f'<div class="post"><h1>Title</h1>{ENTRY}<div><p>Last.</p></div></div>',
    ],
)
def test_title_and_short_sections_outside_the_body_stay(source):
    assert page_text(f"<body>{MENU}{source}<footer>Me</footer>") == f"Title\n{LONG.strip()}\nLast."


@pytest.mark.parametrize(
    "source",
    [
        f'<div class="content has-sidebar">{BODY}</div>',
        f'<main class="no-sidebar">{BODY}</main>',
        f'<article class="post social">{BODY}</article>',
        f'<main><article class="post social">{BODY}</article></main>',
        f'<div class="widget"><article>{BODY}</article></div>',
        f'<form id="page">{BODY}</form>',
    ],
)
def test_names_never_discard_the_main_part(source):
    assert page_text(f"<body>{MENU}{source}<footer>Me</footer>") == LONG.strip()


def test_named_parts_beside_the_article_go():
    parts = ["comments", "comment-list", "site-footer", "sidebar-1", "related_posts", "ad"]
    beside = "".join(f'<div class="x {name}">{BODY * 3}</div>' for name in parts)
    assert page_text(f"<body><article><p>Short.</p></article>{beside}") == "Short."
    assert page_text(f'<body><div><p>Short.</p></div><div id="comments"><article class="comment">{BODY}</article></div>') == "Short."


def test_short_pages_follow_the_whole_article_of_their_host(spark):
    page = "<body><article><h1>Title</h1><div class='entry'><p>%s</p></div></article>"
    rows = [(f"http://a.test/{i}", page % t) for i, t in enumerate([LONG, LONG, "Short."])]
    got = {r.url: r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {u: f"Title\n{t.strip()}" for (u, _), t in zip(rows, [LONG, LONG, "Short."])}


def test_a_host_with_two_layouts_keeps_the_articles_of_both(spark):
    """Both layouts have the box that holds the text in the other one."""
    layouts = [
        f'{MENU}<div class="text"><h1>First {{}}</h1>{BODY}</div><div class="box"><p>More soon.</p></div>',
        f'{MENU}<div class="text"><p>More soon.</p></div><div class="box"><h1>Second {{}}</h1>{BODY}</div>',
    ]
    rows = [(f"http://a.test/{i}", layouts[i % 3 == 0].format(i)) for i in range(9)]
    for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect():
        number = int(r.url[-1])
        assert r.text == f"{'Second' if number % 3 == 0 else 'First'} {number}\n{LONG.strip()}"


def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def cheapest(word: bytes, t) -> float:
    """The least cost of a word, by plain dynamic programming over all pieces."""
    cost = {b: t._costs[i] for i, b in enumerate(t.bytes) if i >= 259}
    best = [0.0] + [float("inf")] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = best[end - 1] + 100.0
        for start in range(end):
            best[end] = min(best[end], best[start] + cost.get(word[start:end], float("inf")))
    return best[-1]


def test_pieces_are_cheapest_and_decode_to_the_text(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdeno thris é漢\n\t🙂  ") for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += ["Hello world", " ", "  two  spaces ", "x" * 3000, "", None, "word " * 40_000]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(frame, model()), model()).collect()
    assert [(r.doc_id, r.decoded) for r in sorted(got)] == [(i, t or "") for i, t in enumerate(texts)]

    t = transducer(model())
    for word in ("international", "thris", "é漢", "on", "zzxqj"):
        ids, _ = t.encode(pa.array([word]))
        cost = sum(t._costs[i] if i >= 259 else 100.0 for i in ids)
        assert abs(cost - cheapest(b" " + word.encode(), t)) < 1e-9
