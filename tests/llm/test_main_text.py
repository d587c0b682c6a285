"""Main text of small hand-made pages."""

from __future__ import annotations

import time

from starledger.llm.main_text import extract, main_text
from pyspark.sql import functions as F

PROSE = "The house that stood by the river was old, and it had been in the family for as long as they could remember."

MARKED = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad --><div class="ad">{PROSE}</div>
<article><h1>Title &amp; more</h1><p><b>First&nbsp;line
 goes   on<br>here<p>XX## YY%%</p><aside>{PROSE}</aside><ul><li><a href="/x">Related link</a></li></ul><p>Ti.</p></article>
<section id="comments"><article class="comment"><p>{PROSE}</p></article></section><footer>&copy; {PROSE}</footer>"""

UNMARKED = f"""<body><header><h2>Site</h2></header><div id="page"><div class="menu"><a>One</a> <a>Two</a></div>
<h1>A title</h1><div>{PROSE}</div><p>Short one.</p><p>{PROSE}</p><form>Name <input></form><p>Call now</p></div></body>"""


def test_marked_article():
    assert extract(MARKED) == "Title & more\nFirst line goes on here\nXX## YY%%\nTi."


def test_unmarked_page():
    assert extract(UNMARKED) == f"A title\n{PROSE}\nShort one.\n{PROSE}"


def test_unmarked_pages_in_other_languages():
    texts = {
        "Italian": "Nella primavera successiva gli abitanti costruirono tre ponti nuovi sopra quel fiume, perché quelli vecchi erano crollati.",
        "Polish": "Wiosną mieszkańcy zbudowali trzy nowe mosty nad rzeką, ponieważ stare zawaliły się podczas zimowej powodzi.",
        "Russian": "Весной жители построили три новых моста через реку, потому что старые обрушились во время зимнего паводка.",
        "Chinese": "第二年春天,居民们在河上修建了三座新桥,因为旧桥在冬季的洪水中倒塌了。",
    }
    for text in texts.values():
        page = f'<body><div class="menu">{text}</div><div><a href="/">{text}</a></div><h1>1932</h1><p>{text}</p><p>{text}</p><footer>{text}</footer>'
        assert extract(page) == f"1932\n{text}\n{text}"


def test_short_last_paragraph():
    assert extract(f"<body><nav>Menu</nav><p>{PROSE}</p><p>It still stands.</p><footer>Imprint</footer>") == f"{PROSE}\nIt still stands."
    assert extract(f"<body><p>{PROSE}</p><p>It still stands.</p>") == f"{PROSE}\nIt still stands."
    assert extract(f"<body><p>{PROSE}</p><form>Name</form><p>Call now</p><p>Or write</p>") == PROSE


def test_article_inside_marked_elements():
    for wrapper in ("content has-sidebar", "no-sidebar"):
        for tag in ("article", "main"):
            page = f'<div class="{wrapper}"><{tag}><p>{PROSE}</p><div class="share">Share</div></{tag}><div class="sidebar">{PROSE}</div></div>'
            assert extract(page) == PROSE
    teaser = '<div class="related"><article>Read this too</article></div>'
    assert extract(f"<article>{PROSE}</article>{teaser}") == extract(f"<p>{PROSE}</p>{teaser}") == PROSE


def test_head_without_end_tag():
    for start in ("<body>", "<body><div>", "<p>", ""):
        assert extract(f"<html><head><title>T</title><meta charset=utf-8>{start}{PROSE}") == PROSE


def test_links_without_end_tag():
    for page in (
        f'<p><a href="/x">Next</p><p>{PROSE}</p>',
        f'<p><a href="/x">Next<p>{PROSE}',
        f'<div><a href="/x">Next</div><div>{PROSE}</div>',
        f'<ul><li><a href="/x">Next<li>{PROSE}</ul>',
        f'<div><a href="/x">Next <a href="/y">Last</a></div>{PROSE}',
    ):
        assert extract(f"<article>{page}</article>") == PROSE
    assert extract(f'<article><a href="/x"><p>{PROSE}</p><p>{PROSE}</p></a><p>Own text</p></article>') == "Own text"


def test_names_that_only_resemble_boilerplate():
    for attributes in ('class="post comment-enabled"', 'class="post has-comment-form"', 'class="social-science"'):
        assert extract(f"<article {attributes}><p>{PROSE}</p></article>") == PROSE
    inner = f'<div class="entry social-science"><p>{PROSE}</p></div><section id="related-work"><h2>Related work</h2><p>{PROSE}</p></section>'
    assert extract(f"<article>{inner}</article>") == f"{PROSE}\nRelated work\n{PROSE}"
    for name in ("site-footer", "cookieNotice", "comments-area", "ad_banner", "share-buttons top", "comment-thread", "ad-slot-300x250"):
        assert extract(f'<article><p>{PROSE}</p><div class="{name}"><p>{PROSE}</p></div></article>') == PROSE


def test_forms():
    for inner in (f"<p>{PROSE}</p>", f"<article><p>{PROSE}</p></article>"):
        page = f'<form id="aspnetForm"><nav>Menu</nav><input type="hidden" name="state">{inner}<footer>{PROSE}</footer></form>'
        assert extract(page) == PROSE
    assert extract(f"<article><p>{PROSE}</p><form><label>Your name</label><input><button>Send</button></form></article>") == PROSE
    assert extract("<form><label>Name</label><input><label>Password</label><input></form>") == ""


def test_links_in_an_article_speak_for_themselves():
    link = '<p><a href="/x">Read on in this place</a></p>'
    assert extract(f"<article><p>{PROSE}</p>{link}<p>Ti.</p>{link}</article>") == f"{PROSE}\nTi."


def test_open_cells_and_items_take_linear_time():
    started = time.process_time()
    cells = extract("<article><table>" + "<tr><td>one<td>two" * 10_000 + "</table></article>")
    items = extract("<article><ul>" + "<li>one<ul><li>two</ul>" * 10_000 + "</ul></article>")
    assert cells == items == "\n".join(["one", "two"] * 10_000)
    assert time.process_time() - started < 3


def test_odd_pages(spark):
    pages = ["", None, "plain", "<article>", "<article>a</div>b</article>c", "<p>&#0;&bogus;</p>", "<" * 50, "<script>x", "<article>" + "<div>" * 3000 + "deep"]
    found = spark.createDataFrame([(p,) for p in pages], "html string").select(main_text(F.col("html"))).collect()
    assert [r[0] for r in found] == ["", "", "", "", "a\nb", "", "", "", "deep"]
    assert spark.createDataFrame([], "html string").select(main_text(F.col("html"))).count() == 0
