"""Main text of web pages that the tests build; all sites and texts are made up for the tests."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from loanscope.llm.pages import common_lines, main_texts, page_lines

SCHEMA = "page_id bigint, url string, html string, host string, key int"


def _texts(spark, rows):
    found = main_texts(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)).collect()
    return {r.page_id: (r.text, r.n_template) for r in found}


def _page(story, menu="Home News Contact"):
    return f"<html><title>T</title><body><div>{menu}</div><p>{story}</p><p>Read our terms before you order.</p></body></html>"


def test_lines_shared_with_neighbours_go(spark):
    stories = [f"Story {i} tells at length what happened on day {i} in town {i * 7}, which nobody else reported." for i in range(30)]
    rows = [(i, f"http://news.example.com/{i:03d}?from=x", _page(s)) for i, s in enumerate(stories)]
    rows += [(90, "http://other.example.com/001", _page("A page alone on its site keeps all.")), (91, None, _page("No address."))]
    found = _texts(spark, rows)
    assert [found[i] for i in range(30)] == [(s, 2) for s in stories]
    assert found[90][0] == "Home News Contact A page alone on its site keeps all. Read our terms before you order."
    assert found[91][1] == 0


def test_copies_do_not_delete_each_other(spark):
    """Twenty pages with one story, and twenty nearly the same, between two other pages of the site."""
    story = "The same long story is published under many addresses, word for word, and must be kept in every one of them."
    rows = [(i, f"http://a.example.com/m/{i}", _page(story)) for i in range(20)]
    rows += [(20 + i, f"http://b.example.com/m/{i}", _page(f"{story} Edition {i}.") + story) for i in range(20)]
    rows += [(50, "http://a.example.com/a", _page("Something else.")), (51, "http://a.example.com/z", _page("Another thing."))]
    found = _texts(spark, rows)
    assert all(found[i] == (story, 2) for i in range(20))
    assert all(story in found[20 + i][0] for i in range(20))


def test_marked_articles_keep_repeated_sentences(spark):
    html = ("<body class='has-sidebar'><nav>Menu</nav><div class='page-header'>Site</div><main><div>Share this</div><article><header>"
            "<h1>Head &amp; tail</h1></header><p class=x>One<b>two</b>&nbsp;\n three<br>four<p>All rights noted.<script>x('</p>')</script>"
            "<div class='comments'><article>First!</article></div><aside>More</aside><form>Mail</form></article></main>"
            "<div id=cookieNotice>We use them</div><footer>&copy; me</footer>")
    found = _texts(spark, [(i, f"http://x.example.com/{i}", html.replace("four", f"four {i}")) for i in range(3)])
    assert [found[i][0] for i in range(3)] == [f"Head & tail Onetwo three four {i} All rights noted." for i in range(3)]


def test_odd_pages(spark):
    long = "<article>" + "<p>word &lt;</p>" * 50_000
    rows = [(1, "http://x.example.com/a", None), (2, "http://x.example.com/b", ""), (None, "", "<p>no id"), (4, "not a url", "plain & simple"),
            (5, "http://x.example.com/c", long), (6, "http://x.example.com/d", "<div><p>cut off in a ta<a hre"), (7, None, "<head><p>Body"),
            (8, "http://x.example.com/e", "<script>never ends")]
    found = _texts(spark, rows + [rows[3]])
    assert found[1][0] == found[2][0] == found[8][0] == "" and found[None][0] == "no id" and found[4][0] == "plain & simple"
    assert found[5][0] == " ".join(["word <"] * 50_000) and found[6][0] == "cut off in a ta" and found[7][0] == "Body"
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unclosed_and_stray_tags():
    assert page_lines("<ul class=menu><li>a<li>b</ul><p>c</i></div><table><tr><td>d<td>e") == [("c", 0), ("d", 0), ("e", 0)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 4), max_size=9))
def test_common_lines_is_a_longest_common_subsequence(a, b):
    def within(part):
        rest = iter(b)
        return all(x in rest for x in part)

    found = common_lines(a, b)
    assert within([a[i] for i in found])
    assert len(found) == max(n for n in range(len(a) + 1) if any(within(c) for c in combinations(a, n)))
