import html
import re

import pytest

from plantlake.llm import queries
from plantlake.llm.html_extraction import composite_density, main_text
from tests.llm.corpora import generate_prose, read
from tests.support.compare import values

# All test pages are synthetic.
FIRST, SECOND, THIRD, OTHER = (generate_prose(seed, 35) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\n{THIRD}"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)


def test_extracts_exact_article_text_from_sample_pages(result_of, sample_dir):
    def extract_article(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    texts = {
        page["page_id"]: extract_article(page["html"])
        for page in read(sample_dir, "pages")
    }
    actual = values(
        result_of(queries.page_main_text, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in texts.items()
    )


def test_returns_one_row_per_page(result_of, corpus_dir):
    actual = result_of(queries.page_main_text, corpus_dir)
    assert values(actual, "page_id", "url") == values(
        read(corpus_dir, "pages"), "page_id", "url"
    )


def test_handles_null_empty_and_very_long_pages(result_of, corpus_dirs):
    actual = result_of(queries.page_main_text, corpus_dirs["awkward"])
    texts = dict(values(actual, "page_id", "text"))
    assert (texts[10], texts[11], texts[16]) == ("", "", generate_prose(11, 100_000))


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>&copy; Site</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Read on</b>{MENU_HTML}</table><p>Imprint",
        f"<header><h1>Site</h1></header><div id=c>{ARTICLE_HTML}</div><aside><p>{OTHER * 9}</aside>",
        f'<div>{ARTICLE_HTML}</div><div class="user-comments">'
        + f"<article><p>{OTHER}</article>" * 9,
        f"<article>{ARTICLE_HTML}<div class=adBox>{OTHER}</div>{MENU_HTML}<footer>Tags</footer></article>",
        f"<article>{ARTICLE_HTML}</article><div>{f'<p>{OTHER}' * 9}</div>",
        f'<form><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div><button>Go</button></form>',
        f'<div class="has-sidebar">{ARTICLE_HTML}<p hidden>x<p style="display: none">y<form>z</div>',
        f"{MENU_HTML}<div><h1>Title</h1><section><p>{FIRST}<p>Short.</section><div class=ad>{OTHER}"
        f"</div><section><p>{SECOND}<p>{THIRD}</section></div><div>Imprint</div>",
        f"{MENU_HTML}<div>{ARTICLE_TEXT.replace(chr(10), '<br>')}</div><div>Imprint</div>",
        f"<title>Tab</title><script>'</p><p>{OTHER}'</script><!-- <p>{OTHER} --></b></div>{ARTICLE_HTML}",
        "<div>" * 5_000 + ARTICLE_HTML,
    ],
    ids=lambda page: page[:30],
)
def test_removes_boilerplate_around_article(page):
    assert main_text(page) == ARTICLE_TEXT


def test_keeps_all_article_sections_above_density_threshold():
    sections = [(FIRST * 3, SECOND * 3), (THIRD, OTHER)]
    page = "".join(
        f"<div><div class=part><p>{first}<p>{second}</div>{MENU_HTML}</div>"
        for first, second in sections
    )
    assert main_text(f"{MENU_HTML * 9}{page}<div>Imprint</div>") == "\n".join(
        sections[0] + sections[1]
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> A&amp;B\n\t&lt;p&gt; caf&#233; un<b>broken</b> <a href=x>link</a> <p> <p>1 < 2"
    assert main_text(page) == "A&B <p> café unbroken link\n1 < 2"


@pytest.mark.parametrize(
    "page", ["", " ", "<p", "<![if x]>", f"<nav>{OTHER}</nav>", MENU_HTML]
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


def test_links_and_tags_lower_the_density():
    plain, tagged, linked = (
        composite_density(400, link_chars, tags, link_tags, 0.2)
        for link_chars, tags, link_tags in ((0, 2, 0), (0, 8, 0), (300, 8, 6))
    )
    assert plain > tagged > linked > composite_density(400, 400, 8, 8, 0.2) == 0
