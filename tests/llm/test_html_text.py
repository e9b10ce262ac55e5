"""All HTML pages in these tests are synthetic."""

import html
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.html_text import BlockRules, Label, extract_main_text
from ratebook.llm.queries import html_main_text
from tests.llm.texts import documents, prose

FIRST = prose(1)
SECOND = prose(2)
THIRD = prose(3)
MEDIUM_SENTENCE = "This is the one sentence of the page that has a middling length and is worth a look."
NAV_LINKS = (
    "<div><a href=/a>Home</a> | <a href=/b>News</a> | <a href=/c>Contact</a></div>"
)
KEYWORDS = " ".join(f"keyword{number}" for number in range(30))
NEWS = "The old bridge reopens on Monday after two years of repairs."
RUSSIAN = (
    "Вчера вечером городской совет утвердил новый план развития набережной, который обсуждался "
    "почти два года. Жители района получат парк, велосипедные дорожки и небольшую пристань, а "
    "старые склады превратятся в мастерские."
)
FINNISH = (
    "Kaupunginvaltuusto hyväksyi eilen illalla rantakadun uuden kehittämissuunnitelman. Alueen "
    "asukkaat saavat puiston, pyöräteitä sekä pienen laiturin. Vanhat varastot muutetaan "
    "työpajoiksi seuraavien vuosien aikana."
)
CHINESE = (
    "市议会昨晚通过了讨论近两年的滨河发展新规划。"
    + "当地居民将拥有一座公园、自行车道和一个小码头，旧仓库将改建为工作室。" * 2
)
THAI = (
    "สภาเมืองอนุมัติแผนพัฒนาริมแม่น้ำฉบับใหม่เมื่อคืนนี้ ชาวบ้านจะได้สวนสาธารณะและทางจักรยาน"
    * 3
)

CASES = {
    "short blocks take the label of their neighbours": (
        f"{NAV_LINKS}<div>Log in</div>{NAV_LINKS}<p>{FIRST}<p>Indeed.<p>{SECOND}<p>Print{NAV_LINKS}<p>2020",
        [FIRST, "Indeed.", SECOND],
    ),
    "a class that tells the state of the comments does not make an article one": (
        f"<article class='post comments-open'><p>{FIRST}<div class=comments>{SECOND}</article>",
        [FIRST],
    ),
    "a form around an article is a wrapper, and one within it is not": (
        f"{NAV_LINKS}<form><article><p>{FIRST}</p><form><p>{SECOND}</p></form></article></form>",
        [FIRST],
    ),
    "a heading belongs to the content after it": (
        f"<h2>Menu</h2>{NAV_LINKS}<h1>Title</h1><p>Subtitle</p><p>{FIRST}</p><h3>More</h3>{NAV_LINKS}",
        ["Title", "Subtitle", FIRST],
    ),
    "a middling block needs content on one side": (
        f"{NAV_LINKS}<p>{MEDIUM_SENTENCE} No.</p>{NAV_LINKS}<p>{FIRST}</p><p>So.</p><p>{MEDIUM_SENTENCE}</p>{NAV_LINKS}",
        [FIRST, "So.", MEDIUM_SENTENCE],
    ),
    "at the border of the content, its siblings stay and others go": (
        f"{NAV_LINKS}<div>{MEDIUM_SENTENCE}</div><div><p>Short.<p>{FIRST}<p>End.</div><div>{MEDIUM_SENTENCE}</div>",
        ["Short.", FIRST, "End."],
    ),
    "long text without stop words or full of links is boilerplate": (
        f"<p>{KEYWORDS}</p><p>{FIRST}</p><p><a href=/more>{SECOND}</a></p>",
        [FIRST],
    ),
    "a page of short paragraphs still has content": (
        f"{NAV_LINKS}<p>{MEDIUM_SENTENCE}</p>{NAV_LINKS}",
        [MEDIUM_SENTENCE],
    ),
    "prose in furniture is dropped": (
        f"<header>{SECOND}</header><div class='cookieNotice'>{SECOND}</div><div>{FIRST}</div>"
        f"<section id=comments><article><p>{THIRD}</p></article></section><aside>{THIRD}</aside>"
        f"<form><p>{THIRD}</form><div role=contentinfo>{THIRD}</div><footer>{THIRD}</footer>",
        [FIRST],
    ),
    "an article keeps short blocks and loses its furniture": (
        f"<p>{MEDIUM_SENTENCE}</p><article><header><h1><a href=/self>Title</a></h1><p>2 min</p></header>"
        f"<p>One.</p><div class=ad>{SECOND}</div><p>{KEYWORDS}</p>{NAV_LINKS}<p>Two."
        "<span class=sponsored>Buy!</span></p></article>",
        ["Title", "One.", KEYWORDS, "Two."],
    ),
    "the main element overrules the name of its wrapper": (
        f"<div class=sidebar-layout><p>{SECOND}</p><main><p>Only this.</p></main></div>",
        ["Only this."],
    ),
    "a class can name the article": (
        f"<div>Top</div><div class=post-body><p>Short.</p><p>{FIRST}</p><p>End.</p></div><p>Legal",
        ["Short.", FIRST, "End."],
    ),
    "a teaser does not hide the text": (
        f"<div>{FIRST}</div><article>Read next</article>",
        [FIRST],
    ),
    "layout classes and a form around the whole page are no furniture": (
        f"<body class=sidebar><form><div class='has-sidebar'>{NAV_LINKS}<p>{FIRST}</p></div>"
        f"<footer>{MEDIUM_SENTENCE}</footer></form>",
        [FIRST],
    ),
    "references are decoded once and white space is collapsed": (
        "<main>a&amp;lt;b &eacute;&#233;&#xE9;\n\t un<b>break</b>able<br>next&nbsp;1 < 2 </main>",
        ["a&lt;b ééé unbreakable next 1 < 2"],
    ),
    "what a reader cannot see is dropped": (
        "<title>T</title><main>a<script>var t='</p><p>';</script>b<style>p{}</style><!-- <p>c -->"
        "<p hidden>d</p><p style='DISPLAY: none'>e<p>f<![if x]><svg><text>g</text></svg></main>",
        ["ab", "f"],
    ),
    "unclosed and stray tags": (
        "</div><nav><ul><li><a href=/>Up<li>Down</nav><article><p><b>One<br><p>Two</i></span>",
        ["One", "Two"],
    ),
    "quoted brackets, capitals and self-closing tags": (
        "<MAIN><P title='a>b' CLASS = lead>One<BR/>two<svg/> three<!--></p><DIV Class=AD>Buy</DIV>",
        ["One two three"],
    ),
    "a short article outlasts a long comment": (
        f"<article><p>{NEWS}</p></article><div id=disqus_thread><p>{FIRST}</p></div>",
        [NEWS],
    ),
    "a short article with the title outlasts unmarked prose": (
        f"<article><h1>Bridge</h1><p>Open again</p></article><div><p>{FIRST}.</p></div>",
        ["Bridge", "Open again"],
    ),
    "a short article without the title stays beside unmarked prose": (
        f"<article><p>{NEWS}</p></article><div><p>{FIRST}</p></div>",
        [NEWS, FIRST],
    ),
    "comments in the main element go, whatever they are called": (
        f"<main><article><h1>T</h1><p>{FIRST}</article><div id=disqus_thread><p>{SECOND}</div>"
        f"<div id=voices><p>{THIRD}.</div></main>",
        ["T", FIRST],
    ),
    "sections and headings may be named like furniture": (
        f"<article><p>{FIRST}<h2 id=social-policy>Social policy</h2><h2 id=cookies>Cookies</h2>"
        f"<p class=social-life>Brief.<section id=related-work><h2>Work</h2><p>{SECOND}</article>",
        [FIRST, "Social policy", "Cookies", "Brief.", "Work", SECOND],
    ),
    "a hint leaves prose to its neighbours": (
        f"<p>{FIRST}<div class=share-prices><p>{SECOND}</div><p>{THIRD}"
        f"<div class=cookie-law><p>{SECOND}.</div>",
        [FIRST, SECOND, THIRD],
    ),
    "a sidebar stays one however long it is": (
        f"<div><p>{MEDIUM_SENTENCE}</div><div class=sidebar><p>{FIRST}<p>{SECOND}</div>",
        [MEDIUM_SENTENCE],
    ),
    "a form does not become the frame of a short article": (
        f"<article><p>{NEWS}</p><form><p>{FIRST}</p></form></article>",
        [NEWS],
    ),
    "a line between two adverts belongs to the text around them": (
        f"<p>{FIRST}<div class=ad>Buy</div><p>Aha<div class=ad>Buy</div><p>{SECOND}",
        [FIRST, "Aha", SECOND],
    ),
    "the comments of a listing are part of it": (
        f"<article><p>{FIRST}<pre>x = 1 <span class=comment># one</span></pre></article>",
        [FIRST, "x = 1 # one"],
    ),
    "a copyright line ends the content": (
        f"<div><p>{FIRST}<p>© 2020 The makers of this page. All of it.</div>",
        [FIRST],
    ),
    "a section may be about furniture": (
        f"<article><p>{FIRST}<section id=navigation><h2><span id=Social>Ships</span></h2>"
        f"<p>{SECOND}</section><section id=comments><p>{THIRD}</section></article>",
        [FIRST, "Ships", SECOND],
    ),
    "an unmistakable word counts among unknown ones": (
        f"<article><p>{FIRST}<div class=acme-ad-leaderboard>{MEDIUM_SENTENCE}</div><p>{SECOND}"
        f"<div class=coral-comment-stream><p>{THIRD}.</div></article>",
        [FIRST, SECOND],
    ),
    "a count of comments opens them only after the text": (
        f"<div><h1>T</h1><h4>2 comments</h4>{NAV_LINKS}<p>{FIRST}<h2>Comments</h2><p>{NEWS}"
        f"<h3>2 Comments</h3><p>{THIRD}</div>",
        ["T", FIRST, "Comments", NEWS],
    ),
    "teasers in article elements go": (
        f"<div><h1>T</h1><p>{FIRST}</div><article><h3><a href=/x>Next</a></h3><p>{NEWS}</article>",
        ["T", FIRST],
    ),
    "teasers do not displace a shorter text": (
        f"<div><p>{NEWS}</div>"
        + f"<article><h3><a href=/x>Next</a></h3><p>{NEWS}</article>" * 5,
        [NEWS],
    ),
    "paragraphs that are all called widgets stay": (
        NAV_LINKS
        + "".join(
            f"<div class=acme-widget><p>{t}</div>" for t in (FIRST, SECOND, THIRD)
        ),
        [FIRST, SECOND, THIRD],
    ),
    "text for subscribers and a folded section belong to the article": (
        f"<article><p>{FIRST}<div class=subscribe-only><p>{SECOND}</div>"
        f"<section hidden=until-found><p>{THIRD}<span class=sr-only>(new window)</span></section>",
        [FIRST, SECOND, THIRD],
    ),
    "an article may link some items and most of a sentence, but not a whole list": (
        f"<article><p>{FIRST}<ul><li>oak<li><a href=/e>elm</a></ul>"
        "<table><tr><td><a href=/o>Oslo</a><td>700,000</table>"
        f"<p>See <a href=/r>the full report of the council</a>.<p>{SECOND}"
        "<p>Also: <a href=/n>Ten bridges that you have to see</a>"
        "<ul><li><a href=/1>One story</a><li><a href=/2>Another story</a></ul></article>",
        [
            FIRST,
            "oak",
            "elm",
            "Oslo",
            "700,000",
            "See the full report of the council.",
            SECOND,
        ],
    ),
    "formulas and custom elements do not break a paragraph": (
        "<main><x-card><p>H<x-sub>2</x-sub>O, <acronym>NGO</acronym>s and <math><semantics><mi>x"
        "</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math>.</x-card>Next.",
        ["H2O, NGOs and x=1.", "Next."],
    ),
    "the footer of a quotation is part of it": (
        f"<article><blockquote><p>{FIRST}<footer>A poet</footer></blockquote><p>{SECOND}"
        f"<footer>{MEDIUM_SENTENCE}</footer></article>",
        [FIRST, "A poet", SECOND],
    ),
    "unnamed notices and the labels of adverts go by their wording": (
        f"<div><p>We use cookies {SECOND}.</div>{NAV_LINKS}<div><p>{FIRST}<p>- Advertisement -<p>Aha"
        f"<p>{THIRD}<p>Copyright 2020 The makers. All rights reserved.</div>",
        [FIRST, "Aha", THIRD],
    ),
    "a text may speak of cookies and adverts": (
        f"<p>{FIRST}<p>We use cookies {SECOND}.<h2>Advertisement</h2><p>{THIRD}",
        [FIRST, f"We use cookies {SECOND}.", "Advertisement", THIRD],
    ),
    "a notice alone is no content": (
        f"{NAV_LINKS}<div id=cookie-consent>{FIRST}</div>",
        [],
    ),
    "nothing but menus": (f"<nav>{NAV_LINKS}</nav><footer>Legal</footer>", []),
}


@pytest.mark.parametrize("case", CASES)
def test_main_blocks(case):
    page, expected = CASES[case]
    assert BlockRules().main_blocks(page) == expected


@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize(
    "name",
    [
        "content-sidebar-wrap",
        "site right-sidebar",
        "social-theme",
        "top-header",
        "ads-wrapper",
    ],
)
def test_keeps_content_in_wrapper_with_boilerplate_like_class(name, body):
    text = body.format(f"<h1>Title</h1><p>{FIRST}</p><p>End.</p>")
    page = f"<div class='{name}'>{text}<div class=sidebar>{SECOND}</div></div><div>{MEDIUM_SENTENCE}</div>"
    assert BlockRules().main_blocks(page) == ["Title", FIRST, "End."]


@pytest.mark.parametrize(
    "tag",
    ["form", "header", "div class='sidebar right'", "div class=acme-comment-stream"],
)
def test_drops_long_boilerplate_next_to_short_article(tag):
    page = f"<article><p>{NEWS}</p></article><{tag}><p>{FIRST}.<p>{SECOND}."
    assert BlockRules().main_blocks(page) == [NEWS]


@pytest.mark.parametrize("name", ["sidebar", "comments", "ad-container"])
def test_keeps_single_article_regardless_of_wrapper_class(name):
    page = f"{NAV_LINKS}<div class={name}><article><p>{NEWS}</p></article></div>"
    assert BlockRules().main_blocks(page) == [NEWS]


POSTS = [
    "<div><div>anna wrote on 3 May 2020 at 10:15</div><p>{}</div>",
    "<div><b>bob7</b> <i>2 hours ago</i><p>{}</div>",
    "<div><h5>Jörg</h5><div>vor 3 Tagen</div><p>{}</div>",
    "<li><div><b>bob</b> says:<p>{}</p><a href=#r>Reply</a></div>",
]


@pytest.mark.parametrize("page", ["<div>{}</div><div>{}</div>", "<article>{}<ol>{}"])
@pytest.mark.parametrize("post", POSTS)
def test_drops_unlabeled_comments_by_structure(page, post):
    thread = post.format(SECOND) + post.format(THIRD)
    assert BlockRules().main_blocks(page.format(f"<h1>T</h1><p>{NEWS}", thread)) == [
        "T",
        NEWS,
    ]


@pytest.mark.parametrize("post", POSTS)
def test_keeps_thread_when_it_is_the_only_content(post):
    page = f"<nav>{MEDIUM_SENTENCE}</nav><h1>{NEWS}</h1><div>{post.format(FIRST)}{post.format(SECOND)}</div>"
    assert {FIRST, SECOND} <= set(BlockRules().main_blocks(page))


@pytest.mark.parametrize(
    "opening",
    ["2 hours ago", "Updated 2 hours ago", "Anna says:", "It began 2 years ago."],
)
def test_live_blogs_and_interviews_are_not_classified_as_comments(opening):
    entries = "".join(f"<div><p>{opening}<p>{text}</div>" for text in (SECOND, THIRD))
    expected = [FIRST, opening, SECOND, opening, THIRD]
    assert (
        BlockRules().main_blocks(f"<article><p>{FIRST}</p>{entries}</article>")
        == expected
    )


def test_article_with_byline_is_not_grouped_with_its_comments():
    thread = POSTS[1].format(SECOND) + POSTS[1].format(THIRD)
    blocks = BlockRules().main_blocks(
        f"<p>{NEWS}</p>{POSTS[1].format(FIRST)}<div>{thread}</div>"
    )
    assert {FIRST, SECOND, THIRD} & set(blocks) == {FIRST}


@pytest.mark.parametrize(
    "text", [RUSSIAN, RUSSIAN.replace(".", ""), FINNISH, CHINESE, THAI]
)
def test_extracts_languages_without_stop_word_list(text):
    page = f"{NAV_LINKS}<div>{text}</div><div>***</div><div>{text}</div>{NAV_LINKS}<div>{KEYWORDS}</div>"
    assert BlockRules().main_blocks(page) == [text, "***", text]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([FIRST, NAV_LINKS, KEYWORDS, "Aha"]), max_size=12))
def test_ambiguous_block_labels_match_brute_force_neighbour_search(texts):
    def find_nearest_classified(candidates):
        return next((text for text in candidates if text != "Aha"), None)

    expected = [
        text
        for i, text in enumerate(texts)
        if find_nearest_classified(texts[i::-1])
        == find_nearest_classified(texts[i:])
        == FIRST
    ]
    assert (
        BlockRules().main_blocks("".join(f"<div>{text}</div>" for text in texts))
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a <![ <!-- & &# < > x <article> </b> <nav> ' \0".split()
        )
    )
)
def test_malformed_markup_yields_only_trimmed_nonempty_blocks(fragments):
    assert all(
        block == block.strip() != ""
        for block in BlockRules().main_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<!--", "&a", "<b></i>", "<br>x", "<style>", "<nav>x"],
)
def test_repeated_malformed_markup_parses_in_linear_time(piece):
    start = time.process_time()
    assert BlockRules().main_blocks(f"<p>{FIRST}</p>{piece * 50_000}") == [FIRST]
    assert time.process_time() - start < 10


def test_extract_main_text_handles_edge_cases(spark):
    long_page = "<article>" + "<div><b>word" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, f"<p>{FIRST}"),
        (3, long_page),
        (4, FIRST),
        (4, FIRST),
    ]
    rows += [(5, f"<main>a &#{'9' * 5000}; b")]
    pages_df = documents(spark, rows, id_name="page_id", text_name="html")
    pages_df = pages_df.selectExpr("*", "string(NULL) AS url", "0 AS text")
    assert [
        (row.page_id, row.text) for row in extract_main_text(pages_df).collect()
    ] == [
        (1, ""),
        (2, ""),
        (None, FIRST),
        (3, "\n".join(["word"] * 30_000)),
        (4, FIRST),
        (4, FIRST),
        (5, "a � b"),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def article(page: str) -> str:
    markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


@pytest.fixture(scope="module")
def sample_pages(sample_source) -> list[str]:
    return pq.read_table(sample_source / "pages.parquet")["html"].to_pylist()


@pytest.mark.parametrize(
    ("tags", "replacement"),
    [
        ("article|nav|footer", r"<\1div>"),
        ("article|nav|footer", ""),
        ("article|nav|footer|h1|p|ul|li", r"<\1div>"),
    ],
)
def test_precision_and_recall_without_semantic_markup(sample_pages, tags, replacement):
    n_correct = n_extracted = n_expected = 0
    for page in sample_pages:
        stripped_page = re.sub(
            f"<(/?)(?:{tags})>", replacement, re.sub(' class="[^"]*"', "", page)
        )
        words = Counter(" ".join(BlockRules().main_blocks(stripped_page)).split())
        expected = Counter(article(page).split())
        n_correct += (words & expected).total()
        n_extracted = n_extracted + words.total()
        n_expected = n_expected + expected.total()
    assert n_correct / n_expected >= 0.97 and n_correct / n_extracted >= 0.97


def test_second_pass_adds_content_blocks_on_most_sample_pages(sample_pages):
    def needs_second_pass(page):
        first_pass_content = [
            block
            for block in BlockRules().first_pass(page)
            if block.label is Label.CONTENT
        ]
        return len(first_pass_content) < len(BlockRules().main_blocks(page))

    assert sum(map(needs_second_pass, sample_pages)) > len(sample_pages) / 2


def test_extracts_article_text_from_sample_pages(spark, sample_source):
    pages = pq.read_table(sample_source / "pages.parquet").to_pylist()
    texts = {page["page_id"]: (page["url"], article(page["html"])) for page in pages}
    expected = [
        (page_id, url, text, len(text))
        for page_id, (url, text) in sorted(texts.items())
    ]
    assert sorted(html_main_text(spark, sample_source).collect()) == expected
