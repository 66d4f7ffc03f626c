"""Tests for main text extraction on sample pages and on synthetic layouts unseen in training."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speechlog.llm import queries
from speechlog.llm.extraction import main_text
from speechlog.llm.extraction.blocks import extract_blocks
from tests.llm.made_up import table, generate_text
from tests.support import read_records, rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 35)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = f"<h1>The title of it</h1><p>{FIRST}<p>{SECOND}</p>"

LAYOUTS = [
    f"<header>{NOISE}<nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}<footer>{NOISE}</footer>"
    f"</article><section><p>{NOISE}</section></main><aside>{NOISE}</aside><form>{NOISE}</form>",
    f'<body class="sidebar"><div id="cookieBanner">{NOISE}</div><div class="wrap has-sidebar">'
    f'<div class="post-body">{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div></div>'
    f'<div id="comments"><article><p>{NOISE} {NOISE}</article></div></div>',
    f"<form>{MENU_HTML}<article>{ARTICLE_HTML}<p hidden>{NOISE}</p><button>Like</button></article></form>",
    f'<div class="content-sidebar"><main>{ARTICLE_HTML}</main><div>{NOISE}</div></div>',
    f"<div><div>{NOISE}</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><div><p>{NOISE}<p>{NOISE}</div></div>",
    f'{MENU_HTML}{ARTICLE_HTML}<div><a href="/">Home</a> | <a href="/a">About us</a></div>Copyright by Someone',
    f'<title>x</title><script>a("<p>{NOISE}</p>")</script><style>p{{}}</style><!--<p>no-->{ARTICLE_HTML}',
]


@pytest.fixture(scope="module")
def extracted(spark):
    classifier = main_text.fit_block_classifier(main_text.load_labelled_pages(spark))
    return lambda pages: rows(
        main_text.extract_main_text(table(spark, "pages", pages), classifier)
    )


def test_extracts_only_article_text_from_each_layout(extracted):
    actual = extracted([(n, "url", page) for n, page in enumerate(LAYOUTS)])
    assert [text for _, _, text, _ in actual] == [
        f"The title of it\n{FIRST}\n{SECOND}"
    ] * len(LAYOUTS)


def test_handles_short_blocks_html_entities_and_whitespace(extracted):
    page = (
        '<article><header><h1 id="comments">A&amp;B</h1></header><p> caf&eacute;&nbsp;\n&#128512; '
        '<b>b</b>old<br>on</p><ul><li>one<li>see <a href="/">this</a> too</ul>&lt;end&gt;'
    )
    text = "A&B\ncafé 😀 bold on\none\nsee this too\n<end>"
    assert extracted([(1, "url", page)]) == [(1, "url", text, len(text))]


def test_handles_edge_case_rows(extracted):
    long_page = "<article>" + "<div><b>" * 20_000 + f"<p>{FIRST}" * 5_000
    actual = extracted(
        [
            (1, None, None),
            (2, "u", ""),
            (2, "u", ""),
            (3, "u", MENU_HTML),
            (None, "u", long_page),
        ]
    )
    assert actual[:4] == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
    ]
    assert actual[4][2] == "\n".join([FIRST] * 5_000)
    assert extracted([]) == []


MARKUP_FRAGMENTS = '< > </ /> <! <![ ]> <!-- --> <? & &# ; " = p a br h1 svg script form class id 9 é'.split()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " "])).map("".join))
def test_arbitrary_markup_yields_well_formed_blocks(page):
    for block in extract_blocks(page):
        assert block["text"] == " ".join(block["text"].split())
        assert 0 <= block["link_words"] <= block["words"] > 0


def test_sample_pages_match_reference(spark, data_root):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            r"</?(?:p|h1|br|b)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    data_dir = str(data_root / "sf0.1")
    expected = sorted(
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_records(data_dir, "pages")
    )
    assert rows(queries.page_texts(spark, data_dir), "page_id", "text") == expected
