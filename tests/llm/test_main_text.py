import pytest

from fleetpulse.llm.main_text import main_text
from fleetpulse.llm.page_markup import read_blocks

SCHEMA = "page_id long, url string, html string, text string, host string"
MENU = "<div>Home News Sports Weather Money Travel Contact</div>"
NOTICE = "<div><p>All offers on this site end on the last day of June.</p></div>"


def texts(spark, pages: list) -> dict:
    rows = main_text(spark.createDataFrame([(*p, "clash", None) for p in pages], SCHEMA)).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    return {r.page_id: r.text for r in rows}


@pytest.mark.parametrize("html, want", [
    # Made-up pages: open elements, references, scripts, comments, text around and inside the article.
    ("<html><head><title>T</title><style>p{}</style><script>var a='</p><article>no';</script></head><body class='has-menu'><nav>Menu</nav>"
     "<article><header><h1>A &amp; B</h1></header><p><b>One\n  two<br>three<p>F&uuml;r &#8364;5<!-- no --></article><footer>&copy; x</footer>", "A & B\n\nOne two three\n\nFür €5"),
    ("<header>Site</header><main><p>Text<div class='share-buttons'>Tweet</div><aside>More</aside><form>Mail <input></form><p>End</main><div id=comments>Nice!</div>", "Text\n\nEnd"),
    ("<article><ul><li>one<li>two <i>x</i>y</ul><table><tr><td>a<td>b<tr><td>c</table></article>", "one\n\ntwo xy\n\na b\n\nc"),
    ("<article>cut in the middl", "cut in the middl"),
    ("<article></article>", ""), ("", ""), (None, ""), ("plain text", "plain text")])
def test_markup(spark, html, want):
    assert texts(spark, [(1, "http://a.example.com/", html)]) == {1: want}


def test_repeated_frames_go_and_copies_stay(spark):
    body = "<div><p>Story {0} begins here, {0} nobody told it {0} before.</p><p>Short end {0}.</p></div>"
    pages = [(i, "http://a.example.com/%d" % i, MENU + body.format(f"n{i}") + NOTICE) for i in range(6)]
    pages += [(10, "http://a.example.com/copy", pages[0][2])]                                  # an exact copy
    pages += [(11, "http://b.example.com/", MENU + body.format("b") + NOTICE)]                 # alone on its host
    long = " ".join(f"word{i}" for i in range(60))
    pages += [(12 + i, None, f"<p>{long}</p><p>Page {i} says {i} words {i} of {i} its {i} own.</p>") for i in range(2)]
    got = texts(spark, pages)
    story = "Story {0} begins here, {0} nobody told it {0} before.\n\nShort end {0}."
    assert {k: got[k] for k in range(6)} == {i: story.format(f"n{i}") for i in range(6)}
    assert got[10] == got[0]
    assert got[11].startswith("Home News") and story.format("b") in got[11]
    assert got[12] == long + "\n\nPage 0 says 0 words 0 of 0 its 0 own."


def test_copied_articles_stay_whole(spark):
    html = "<nav>Home</nav><article><p>Same words on many pages of this one host.</p></article><div class=ad>Buy {}</div>"
    got = texts(spark, [(i, "https://c.example.com/", html.format(i)) for i in range(5)])
    assert set(got.values()) == {"Same words on many pages of this one host."}


def test_notices_inside_articles_go_and_quotations_stay(spark):
    # Made-up articles: each with the site's notice, some with a shared quotation, one only a copy.
    notice, quote = "Subscribe now and get our weekly letter for free.", "To be or not to be, that is the question."
    html = "<article><h1>Report {0}</h1><p>{1}</p><p>Number {0} tells {0} its {0} own {0} story.</p>{2}</article>"
    pages = [(i, "https://d.example.com/", html.format(i, notice, f"<p>{quote}</p>" if i < 4 else "")) for i in range(9)]
    pages += [(9, "https://d.example.com/", pages[8][2]), (10, "https://d.example.com/", f"<article>{notice}</article>"),
              (11, "https://e.example.com/", pages[8][2])]
    got = texts(spark, pages)
    own = "Report {0}\n\nNumber {0} tells {0} its {0} own {0} story."
    assert {i: got[i] for i in range(9)} == {i: own.format(i) + (f"\n\n{quote}" if i < 4 else "") for i in range(9)}
    assert got[9] == got[8] and got[10] == notice and notice in got[11]


def test_long_page_and_empty_table(spark):
    words = "word " * 400_000
    assert texts(spark, [(1, "http://a/", f"<p>{words}</p>" + "<p><b>" * 2000)]) == {1: words.strip()}
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unclosed_elements_cost_no_time():
    assert [b.text for b in read_blocks("<div><b><p>x" * 3000)] == ["x"] * 3000
