import numpy as np
import pytest

from tonearm.llm.dom import parse_page
from tonearm.llm.main_text import decode, fit_main_text, main_texts

PAGES = "page_id long, url string, html string, text string"
PROSE = ["The river was high, and nobody crossed it.", "They waited until noon; then the rain stopped.", "A boat came at last.",
         "Its owner asked for too much, as always.", "So they walked on, hungry but calm."]


def made_up_page(i):
    body = "".join(f"<p>{PROSE[(i + k) % 5]} {i} {k}</p>" for k in range(2 + i % 5))
    menu = "".join(f'<li><a href="/{k}">Part {k}</a></li>' for k in range(5))
    return f"<html><body><nav><ul>{menu}</ul></nav><div class='ad'>Buy {i} now!</div><article><h1>Day {i}</h1>{body}</article><footer>&copy; us</footer>"


@pytest.fixture(scope="module")
def trees(spark):
    return fit_main_text(spark.createDataFrame([(made_up_page(i),) for i in range(80)], "html string"))


def text_of(frame, trees, *pages):
    rows = main_texts(frame([(i, "u", html, "x") for i, html in enumerate(pages)], PAGES), trees).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


def test_the_article_is_found_under_other_names(frame, trees):
    page = """<body><header class="site-header"><a href="/">Home</a></header><div class="cookie-notice"><p>We use cookies, as others do.</p></div>
        <div class="post"><h1>Title &amp; more</h1><p>First   <b>bold</b>,<br>broken\n text.<p>Second, unclosed paragraph.
        <aside class="sidebar"><p>See also this other story.</p></aside><p>Third one.</p>
        <div class="comments"><p>I liked this story, said a reader.</p></div></div><script>var t="</p>";</script><footer>Copyright</footer>"""
    assert text_of(frame, trees, page, made_up_page(500)) == [
        "Title & more\nFirst bold, broken text.\nSecond, unclosed paragraph.\nThird one.",
        "\n".join(["Day 500", f"{PROSE[0]} 500 0", f"{PROSE[1]} 500 1"])]


def test_odd_pages(frame, trees):
    odd = [None, "", "<", "<p", "<!-- open", "<script>x", "</div></div>", "<div>" * 3000, "&#0;<p>&notanentity;</p>"]
    texts = text_of(frame, trees, *odd, "<article><p>" + "word " * 200_000 + "</article>")
    assert texts[:2] == ["", ""] and len(texts[-1]) == 999_999


def test_nothing_is_kept_below_a_dropped_node():
    nodes = parse_page("<div><p>one</p><p>two</p></div><section><p>three</p></section>")
    odds = np.array([0.0, -9.0, 1.0, 1.0, 1.0, 1.0, -1.0, 5.0, 5.0])
    assert [n.text for n, kept in zip(nodes, decode(nodes, odds), strict=True) if kept and n.text] == ["three"]


@pytest.mark.parametrize(("html", "texts"), [
    ("<head><title>T</title><meta charset=utf-8><p>No end of the head.", ["No end of the head."]),
    ("<head><style>p{}</style><body>Plain text", ["Plain text"]),
    ("<p>An icon <svg /> here<p>and <svg><g><title>x</title></g></svg> there", ["An icon here", "and there"]),
    ("<div><button>Send</div><p>After an open button.", ["After an open button."]),
    ("<select><option>One<option>Two</select><p>After a choice.", ["After a choice."]),
    ("<p title=it's>A stray quote.</p><p title='it is'>A pair.", ["A stray quote.", "A pair."]),
    ("<p data-x=\"a>b\">Quoted &gt;.</p><p class=\"open>Open quote.", ["Quoted >.", "Open quote."]),
    ("<noscript>Never closed<p>Shown.", ["Never closed", "Shown."]),
    ("<p>Before<script>if (a < b) '</p>'</script> after.", ["Before after."]),
])
def test_markup_as_pages_have_it(html, texts):
    assert [node.text for node in parse_page(html) if node.text] == texts


LAYOUTS = [  # made-up pages, each with the text that belongs to it
    ("<head><title>x</title><body><nav><a href=/>Home</a> <a href=/b>News</a></nav><article class='post related-topic'><h1>A day</h1>{}</article>", "A day\n{}"),
    ("<div class=menu><ul><li><a href=/>Home</a></ul></div><div class='post-content'><h2>A day</h2>{}</div><div class=comments><p>Nice story, thanks!</p></div>",
     "A day\n{}"),
    ("<header><a href=/>Site</a></header><main><header><h1>A day</h1></header>{}<form class=newsletter><p>Get our letters.</p><button>Go</form></main><footer>Us</footer>",
     "A day\n{}"),
    ("<article>{}</article><aside class=sidebar><p>Other stories you may like, and more of them.</p></aside>", "{}"),
]


@pytest.mark.parametrize("own_pages", [True, False])
def test_layouts_with_and_without_pages_to_learn_from(spark, frame, trees, own_pages):
    learned = trees if own_pages else fit_main_text(spark.createDataFrame([("<p>No article here.",)], "html string"))
    body = [" ".join(PROSE[k:k + 3]) for k in range(3)]
    pages = [html.format("".join(f"<p>{p}</p>" for p in body)) for html, _ in LAYOUTS]
    assert text_of(frame, learned, *pages) == [text.format("\n".join(body)) for _, text in LAYOUTS]


def test_an_empty_table(spark, trees):
    assert main_texts(spark.createDataFrame([], PAGES), trees).collect() == []
