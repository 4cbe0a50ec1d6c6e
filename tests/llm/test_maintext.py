import time

import pytest

from greenledger.llm.maintext import extract_main_text, main_text

# Pages made up for these tests.
ARTICLE = [
    "Rain in the valley", "After three dry weeks, rain reached the valley on Monday; farmers were relieved.",
    "Short.", "The river rose by a metre, and two bridges were closed. No one was hurt, the mayor said.",
    "It may rain again on Friday, but less.",
]
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"
PARAGRAPHS = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{p}</p>" for p in ARTICLE[1:])
COMMENT = "<p>I live there, and it was worse than you write: the cellar was full, the garden gone. Thanks for nothing!</p>" * 4


@pytest.mark.parametrize("body", [
    f"<nav>{MENU}</nav><article>{PARAGRAPHS}</article><footer>© The Valley News. All rights reserved, as always.</footer>",
    f"<div id=top>{MENU}</div><div class=x1>{PARAGRAPHS}</div><div class=x2>{MENU}</div><div class=x3>The Valley News</div>",
    f"<header><h2>The Valley News</h2></header>{PARAGRAPHS}<footer>Contact</footer>",
    f"<main><header><h1>{ARTICLE[0]}</h1></header><div>" + "<p>".join(["", *ARTICLE[1:]]) + f"</div></main><div class='comments'>{COMMENT}</div>",
    f"<div class='cookie-notice'>We use cookies, and so do our partners. You can agree, or you can leave.</div><article>{PARAGRAPHS}"
    f"<aside><p>Read also: how to dry a cellar, step by step.</p></aside></article><section id='comments'>{COMMENT}</section>",
    f"<div class='sidebarLeft'><p>Our readers say that this page is good, useful and free.</p></div><div class='post-content'>{PARAGRAPHS}"
    "<form><label>Your mail, please:</label><input><button>Subscribe</button></form><div class='ad'>Buy boots. They are dry!</div></div>",
    f"<table><tr><td>{MENU}<td>{PARAGRAPHS}</table>",
])
def test_the_article_and_nothing_else(body):
    html = f"<!DOCTYPE html><html><head><title>{ARTICLE[0]}</title><style>p{{margin:0}}</style></head><body>{body}</body></html>"
    assert main_text(html).split("\n") == ARTICLE


def test_all_blocks_of_an_article_stay():
    blocks = ["A list", "one", "two", "x = 1 < 2 & y", "a, b", "A caption"]
    html = (
        f"<article>{PARAGRAPHS}<h2>A list</h2><ul><li>one<li>two</ul><pre>x = 1 &lt; 2 &amp; y</pre><table><tr><td>a,\n b</table>"
        "<figure><img src=x><figcaption>A <i>cap</i>tion</figcaption></figure><!-- not > this --></article>"
    )
    assert main_text(html).split("\n") == ARTICLE + blocks


def test_references_white_space_and_broken_markup():
    assert main_text("<p>Caf&eacute; &#x2014;\n\t a&nbsp;b&amp c &unknown; 1 < 2 <br>x<script>if (a < b) '</p>'</script>y</p>") == "Café — a b& c &unknown; 1 < 2 xy"
    assert main_text("<article><p><b>One.<br><p>Two <a href=x\">three</a> four.</article>") == "One.\nTwo three four."
    assert main_text("no markup at all") == "no markup at all"
    assert main_text("<p>The end is missing <a href='") == "The end is missing"
    assert main_text("<nav>Only a menu</nav>") == main_text("<!-- open") == main_text("<script>") == ""


@pytest.mark.parametrize("part", ["<div>", "<a ", '<a b="', "<!-", "</p", "<p>x.", "<b>x", "<i a='>", "&amp", "<script>", "<li><ul>", "<div class=a><p>x</p>"])
def test_time_grows_with_length(part):
    start = time.process_time()
    main_text(part * (400_000 // len(part)))
    assert time.process_time() - start < 20


def test_rows(spark):
    rows = [(1, "u", f"<p>{ARTICLE[1]}</p>", 1), (1, "u", f"<p>{ARTICLE[1]}</p>", 1), (2, None, None, 2), (None, "v", "", 3), (3, "w", "<p>é😀", 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=str)
    n = len(ARTICLE[1])
    assert found == sorted([(1, "u", ARTICLE[1], n)] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "é😀", 2)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
