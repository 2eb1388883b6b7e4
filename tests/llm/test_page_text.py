"""Which parts of a web page count as its text. The pages are made up for these tests."""

import pytest

from critiq.llm.page_text import extract_text, page_blocks


def _kept(html: str) -> list[str]:
    return [block.text for block in page_blocks(html) if not block.aside]


@pytest.mark.parametrize("name", ["content no-sidebar", "site has-sidebar", "layout with-header", "social-sciences"])
def test_wrappers_that_only_mention_furniture_keep_their_text(name):
    assert _kept(f'<div class="{name}"><div><p>Story</p></div></div>') == ["Story"]


@pytest.mark.parametrize("opening", ["<form>", '<div class="sidebar">', '<div id="page-header">'])
def test_what_surrounds_the_article_is_not_furniture(opening):
    page = f"{opening}<nav>Menu</nav><main><article><p>Story</p></article><div class='comments'><article>Hi</article></div></main>"
    assert _kept(page) == ["Story"]


@pytest.mark.parametrize("name", ["ad", "site-footer", "main-nav", "comment-list", "box sidebar"])
def test_furniture_goes(name):
    assert _kept(f'<div class="{name}">Other</div><p>Story</p>') == ["Story"]


@pytest.mark.parametrize("html, texts", [
    ('<p title="5" tall">One</p><p>Two</p>', ["One", "Two"]),
    ("<p title=Bob's>One</p><p>Two</p><p>It's three</p>", ["One", "Two", "It's three"]),
    ('<p title="a > b" x=\'>\'>One</p>', ["One"]),
    ("<p>1 < 2 and 3 > 2</p><!-- no <p> --><p>Two", ["1 < 2 and 3 > 2", "Two"]),
])
def test_quotes_open_a_value_only_after_an_equals_sign(html, texts):
    assert _kept(html) == texts


def _plain_page(i: int, sentences: int) -> str:
    """A made-up page of plain ``div`` elements whose menu and footer differ from page to page."""
    story = "".join(f"<p>Story {i} goes on, part {n}.</p>" for n in range(sentences))
    return (
        f"<div><div>Menu {i}</div><div>Topic {i % 3}</div></div><div><h1>Title {i}</h1>{story}<div>Share this</div>"
        f"<form>Reply {i}</form></div><div>Seen {i} times</div>"
    )


def test_templates_find_the_article_among_plain_elements(spark):
    rows = [(i, f"http://plain.example/{i}", _plain_page(i, 1 + i % 4)) for i in range(12)]
    rows += [(100 + i, "http://small.example/", "<nav>Menu</nav><p>Text</p>") for i in range(2)]
    rows += [(200 + i, "http://copies.example/", _plain_page(1, 2)) for i in range(8)] + [(300, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for i in range(12):
        assert got[i].split("\n\n") == [f"Title {i}"] + [f"Story {i} goes on, part {n}." for n in range(1 + i % 4)]
    assert got[100] == "Text" and got[300] == ""
    assert "Story 1 goes on, part 1." in got[200]


def test_a_heading_just_outside_the_region_stays(spark):
    page = lambda i: (
        f"<div><ul><li>Link {i}</ul></div><div><h1>Title {i}</h1><div class=body>{f'<p>Word {i}. ' * (2 + i % 3)}</div></div>")
    rows = [(i, "http://h.example/", page(i)) for i in range(9)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: "\n\n".join([f"Title {i}"] + [f"Word {i}."] * (2 + i % 3)) for i in range(9)}
