"""Score text blocks as content or boilerplate from their HTML tags, roles, classes and IDs.

Tags and roles have defined semantics, but class names and IDs are only conventions: "right-sidebar"
names a page wrapper as often as the sidebar itself. A name is therefore a weaker signal the more
other words it contains, and is ignored if its element contains most of the page.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from enum import Enum, auto
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Markup scores. Long prose scores 3 or 4 on text alone, which only BOILERPLATE_REGION_SCORE outweighs.
IN_ARTICLE_SCORE = 1
BOILERPLATE_HINT_SCORE = -2
OUTSIDE_ARTICLE_SCORE = -2
ARTICLE_HEADER_SCORE = -4
BOILERPLATE_REGION_SCORE = -9

# An element containing more than this share of the page text or article text is a page wrapper.
WRAPPER_SHARE_THRESHOLD = 2 / 3

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)

# Class and ID keywords for article content, page wrappers, layout components and embedded
# boilerplate. The strong boilerplate keywords are rarely used in any other sense.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_WRAPPER_WORDS = frozenset("content layout main page site".split())
_LAYOUT_WORDS = frozenset(
    """banner breadcrumb breadcrumbs footer masthead menu modal nav navbar navigation pagination
    popup sidebar toolbar widget widgets""".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts comentarios comment commentaires commentlist
    comments disqus kommentare newsletter outbrain promo signup sponsored subscribe
    taboola""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    """advertising consent cookie cookies feedback gdpr notice related replies reply respond share
    sharing social sponsor""".split()
)

# Generic words that carry no signal in a class name or ID.
_FILLER_WORDS = frozenset(
    """area articles author bar block body bottom box button buttons col column container form
    global group header holder icons info inner item items left link links list media message meta
    module outer panel posts primary reader region right row secondary section slot stories text
    thread top unit user wrap wrapper zone""".split()
)
_KNOWN_WORDS = (
    _ARTICLE_WORDS | _WRAPPER_WORDS | _LAYOUT_WORDS | _BOILERPLATE_WORDS | _FILLER_WORDS
)

# State classes such as "has-sidebar" or "comments-open" describe the context, not the content.
_STATE_CLASS_PATTERN = re.compile(
    r"(?:has|with|without|no|category|tag)[-_].*|.*[-_](?:open|closed|enabled|disabled|free|only)"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Role(Enum):
    """The semantic role of an element, inferred from its markup."""

    PAGE = auto()
    MAIN = auto()
    ARTICLE = auto()
    NAMED_ARTICLE = auto()
    HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    # A class or ID that almost always means boilerplate, such as "comment-list" or a bare "sidebar".
    FIRM_NAME = auto()
    # A boilerplate class or ID that page wrappers also use, such as "content-sidebar-wrap".
    LOOSE_NAME = auto()
    # A class or ID with a boilerplate keyword among other words, such as "related-work".
    HINT = auto()


class Region(NamedTuple):
    """An element's role and the index of its parent region. The page root is region 0."""

    role: Role
    outer: int


class Block(NamedTuple):
    """The text between two block boundaries, with the share of its alphanumerics inside links.

    `element` is the ID of the enclosing block-level element, and `container` is its parent's ID.
    `in_thread` is true if the block belongs to one of a series of elements that look like comments.
    """

    text: str
    link_density: float
    tag: str
    element: int
    container: int
    region: int
    in_thread: bool = False


class BlockContext(NamedTuple):
    """A block's markup score, its enclosing `article` (or 0), and whether that is a main article."""

    weight: int
    article: int
    leads: bool


class _RegionContext(NamedTuple):
    """Signals accumulated from a block's enclosing regions. Articles are identified by region index."""

    main: int = 0
    article: int = 0
    named_article: int = 0
    declared: bool = False
    firm: bool = False
    loose: bool = False
    form: bool = False
    hinted: bool = False
    header: bool = False


_BOILERPLATE_SIGNAL_BY_ROLE = {
    Role.FURNITURE: "declared",
    Role.FIRM_NAME: "firm",
    Role.LOOSE_NAME: "loose",
    Role.FORM: "form",
    Role.HINT: "hinted",
    Role.HEADER: "header",
}


def infer_roles(tag: str, attributes: Mapping[str, str]) -> Iterator[Role]:
    """Yield an element's roles, outermost first."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        yield Role.MAIN
    elif tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        yield Role.FURNITURE
    else:
        if attributes:
            yield from _infer_roles_from_names(
                tag, attributes.get("class", ""), attributes.get("id", "")
            )
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
            yield Role.ARTICLE
        elif tag in ("form", "header"):
            yield Role[tag.upper()]


def score_markup(
    blocks: Sequence[Block], regions: Sequence[Region], is_prose: Sequence[bool]
) -> list[BlockContext]:
    """Return the markup score and article context of each block."""
    contexts = _places(regions, _find_wrapper_regions(blocks, regions, is_prose))
    contexts = [contexts[block.region] for block in blocks]
    eligible_mask = [
        not (ctx.declared or ctx.firm or ctx.loose or ctx.form) for ctx in contexts
    ]
    if any(ctx.main and eligible for ctx, eligible in zip(contexts, eligible_mask)):
        # By definition, the main element contains all page-specific content.
        eligible_mask = [
            bool(ctx.main) and eligible
            for ctx, eligible in zip(contexts, eligible_mask)
        ]
    paragraph_indices = (
        i for i, block in enumerate(blocks) if block.tag not in HEADINGS
    )
    prose_indices = [i for i in paragraph_indices if eligible_mask[i] and is_prose[i]]
    # A comment thread with no prose before it is the page's main content.
    if prose_indices and not blocks[prose_indices[0]].in_thread:
        eligible_mask = [
            eligible and not block.in_thread
            for block, eligible in zip(blocks, eligible_mask)
        ]
    # Site builders label every paragraph a widget, so ignore hints that cover most of the text.
    sizes = [
        (len(blocks[i].text), contexts[i].hinted)
        for i in prose_indices
        if eligible_mask[i]
    ]
    hint_score = (
        0
        if sum(size * (hinted - WRAPPER_SHARE_THRESHOLD) for size, hinted in sizes) > 0
        else BOILERPLATE_HINT_SCORE
    )
    candidates = [
        (block, ctx)
        for block, ctx, eligible in zip(blocks, contexts, eligible_mask)
        if eligible
    ]
    # An article whose heading is a link is a teaser, unless it contains the page title.
    linked_heading_contexts = (
        ctx
        for block, ctx in candidates
        if block.tag in HEADINGS and block.link_density == 1
    )
    teasers = {ctx.article for ctx in linked_heading_contexts} - {0}
    main_articles = _find_main_articles(candidates, teasers)

    def build_block_context(
        block: Block, ctx: _RegionContext, eligible: bool
    ) -> BlockContext:
        in_main_article = ctx.article in main_articles
        is_secondary = not in_main_article and (
            bool(main_articles) or ctx.article in teasers
        )
        article = ctx.article or (0 if is_secondary else ctx.named_article or ctx.main)
        if not eligible or (ctx.header and not article):
            return BlockContext(BOILERPLATE_REGION_SCORE, 0, False)
        score = (
            IN_ARTICLE_SCORE * bool(article)
            + OUTSIDE_ARTICLE_SCORE * is_secondary
            + hint_score * ctx.hinted
        )
        if ctx.header and block.tag not in HEADINGS:
            score += ARTICLE_HEADER_SCORE
        return BlockContext(score, article, in_main_article)

    return list(map(build_block_context, blocks, contexts, eligible_mask))


def _infer_roles_from_names(tag: str, classes: str, element_id: str) -> Iterator[Role]:
    names = [
        _words(name)
        for name in classes.split()
        if not _STATE_CLASS_PATTERN.fullmatch(name)
    ]
    # Heading and section IDs are usually slugs of the title, so they may contain arbitrary words.
    id_words = _words(element_id)
    title_words = frozenset()
    if (
        tag == "section"
        and _has_only_known_words(id_words)
        and not id_words & _STRONG_BOILERPLATE_WORDS
    ):
        title_words = id_words
    elif tag not in HEADINGS and (tag != "section" or _has_only_known_words(id_words)):
        names.append(id_words)
    words = title_words.union(*names)
    known_name_words = frozenset().union(*filter(_has_only_known_words, names))
    is_single_layout_word = len(words) == 1 and known_name_words & _LAYOUT_WORDS
    if is_single_layout_word or (
        known_name_words & _BOILERPLATE_WORDS and not words & _WRAPPER_WORDS
    ):
        yield Role.FIRM_NAME
    elif (
        known_name_words & _LAYOUT_WORDS
        or known_name_words & _BOILERPLATE_WORDS
        or words & _STRONG_BOILERPLATE_WORDS
    ):
        yield Role.LOOSE_NAME
    elif words & _LAYOUT_WORDS or words & _BOILERPLATE_WORDS:
        yield Role.HINT
    elif words & _ARTICLE_WORDS:
        yield Role.NAMED_ARTICLE
    if "header" in known_name_words and tag not in HEADINGS:
        yield Role.HEADER


def _words(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_PART_PATTERN.findall(name)))


def _has_only_known_words(name: frozenset[str]) -> bool:
    """Return whether every word in a name is known, ignoring short prefixes such as "js" or "wp"."""
    return all(len(word) <= 2 for word in name - _KNOWN_WORDS)


def _places(
    regions: Sequence[Region], wrappers: frozenset[int] = frozenset()
) -> list[_RegionContext]:
    """Return the accumulated context of each region. Parents always precede their children."""
    contexts = [_RegionContext()]
    for region_id, (role, parent_id) in enumerate(regions[1:], 1):
        ctx = contexts[parent_id]
        if role is Role.MAIN:
            ctx = _RegionContext(main=ctx.main or region_id)
        elif role is Role.ARTICLE:
            ctx = ctx._replace(article=ctx.article or region_id)
        elif role is Role.NAMED_ARTICLE:
            ctx = ctx._replace(named_article=ctx.named_article or region_id)
        elif region_id not in wrappers:
            ctx = ctx._replace(**{_BOILERPLATE_SIGNAL_BY_ROLE[role]: True})
        contexts.append(ctx)
    return contexts


def _find_wrapper_regions(
    blocks: Sequence[Block], regions: Sequence[Region], is_prose: Sequence[bool]
) -> frozenset[int]:
    """Return the regions that contain too much of the page to be boilerplate, despite their markup."""
    contexts = _places(regions)

    def select_blocks(predicate: Callable[[_RegionContext], object]) -> set[int]:
        return {
            i for i, block in enumerate(blocks) if predicate(contexts[block.region])
        }

    def find_dominant_regions(block_indices: set[int]) -> set[int]:
        text_lengths = [0.0] * len(regions)
        for i in block_indices:
            text_lengths[blocks[i].region] += _unlinked_length(blocks[i])
        for region_id in range(len(regions) - 1, 0, -1):
            text_lengths[regions[region_id].outer] += text_lengths[region_id]
        return {
            region_id
            for region_id, size in enumerate(text_lengths)
            if size > WRAPPER_SHARE_THRESHOLD * text_lengths[0]
        }

    candidates = select_blocks(lambda ctx: not ctx.declared)
    boilerplate = select_blocks(lambda ctx: ctx.firm)
    article_blocks = candidates & select_blocks(lambda ctx: ctx.article or ctx.main)
    prose = {i for i in candidates if is_prose[i]}
    titles = {i for i in candidates if blocks[i].tag == "h1"}
    wrappers = find_dominant_regions(article_blocks - boilerplate) | (
        find_dominant_regions(prose) & find_dominant_regions(titles)
    )
    if not prose & (article_blocks - boilerplate):
        # No article markup identifies the content, so fall back to the text least like boilerplate.
        fallbacks = (
            prose - boilerplate - select_blocks(lambda ctx: ctx.form),
            article_blocks,
            prose - boilerplate,
        )
        wrappers |= find_dominant_regions(next(filter(None, fallbacks), set()))
    # Some web frameworks wrap the whole page in a form, but none wraps only an article body.
    return frozenset(
        i
        for i in wrappers
        if not (regions[i].role is Role.FORM and contexts[i].article)
    )


def _find_main_articles(
    candidates: Sequence[tuple[Block, _RegionContext]], teasers: set[int]
) -> set[int]:
    """Return the articles containing the page title, or else all if they hold most of the text."""
    with_title = {ctx.article for block, ctx in candidates if block.tag == "h1"}
    teasers = teasers - with_title
    candidates = [
        (block, ctx) for block, ctx in candidates if ctx.article not in teasers
    ]
    with_body = {
        ctx.article for block, ctx in candidates if block.tag not in HEADINGS
    } - {0}
    article_length_margin = sum(
        _unlinked_length(block) * (1 if ctx.article else -1)
        for block, ctx in candidates
    )
    return with_title & with_body or (with_body if article_length_margin > 0 else set())


def _unlinked_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)
