"""Split an HTML page into text blocks and track the region that contains each block."""

import re
from collections import Counter
from itertools import count
from typing import NamedTuple

from ratebook.llm.html_markup import HEADINGS, Block, Region, Role, infer_roles
from ratebook.llm.html_threads import ThreadFinder
from ratebook.llm.html_tokens import tokens

# Container ID of top-level blocks.
PAGE = 0

# Void elements never have content. Inline elements do not start a new block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark
    meter nobr output picture progress q rb rp rt ruby s samp small source span strike strong sub
    sup time tt u var wbr""".split()
)
_MATHML_TAGS = frozenset(
    """math menclose mfenced mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt
    mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split()
)

# Elements that contain only phrasing content, so custom elements inside them are treated as inline.
_PHRASING_CONTAINER_TAGS = HEADINGS | {"p", "pre"}

# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    """annotation annotation-xml audio button canvas datalist iframe noscript object script select
    style svg template textarea title video""".split()
)
_HIDDEN_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = re.compile(r"\s(?:\s+|(?<! ))")

# Headings that start a comment section. A bare "Comments" is excluded because it may be a topic.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+|no|one|readers?'?|user) (?:comments?|repl(?:y|ies)|responses?)"
    r"|\d+ (?:comentarios?|commentaires?|kommentare?)|comments \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Elements implicitly closed by the next start tag of the same name, if they are the innermost block.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())


def split_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return a page's visible blocks in document order, and its regions. Tolerates malformed HTML."""
    parser = _BlockParser()
    for token in tokens(html):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.attributes is None:
            parser.close(token.name)
        else:
            parser.open(*token)
    parser.end_page()
    return parser.blocks, parser.regions


class _Element(NamedTuple):
    """An open element. The last three fields describe the innermost open block-level element."""

    tag: str
    region: int
    unseen: bool
    linked: bool
    inserted: bool
    block: str
    number: int
    container: int


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.regions = [Region(Role.PAGE, 0)]
        self._open = [_Element("", 0, False, False, False, "", PAGE, PAGE)]
        self._open_count = Counter()
        self._numbers = count(PAGE + 1)
        self._starts: dict[int, int] = {}
        self._threads = ThreadFinder()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_sentence = False

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if self._is_block(tag):
            self.end_block()
            if self._open[-1].block == "p":
                self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
                self.close(tag)
        elif tag == "a":
            self.close(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(self._inside(self._open[-1], tag, attributes))
            self._starts.setdefault(self._open[-1].number, len(self.blocks))
            self._open_count[tag] += 1

    def close(self, tag: str) -> None:
        # Closing a custom element that was opened outside the paragraph also ends the paragraph.
        if self._is_block(tag) or (
            "-" in tag and self._open[-1].tag in _PHRASING_CONTAINER_TAGS
        ):
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            closed_tag = self._pop()
        if closed_tag == tag and tag in HEADINGS:
            # With no sentence since the previous heading, this may be a comment count by the title.
            if self._after_sentence:
                self._set_discussion_apart()
            self._after_sentence = False

    def add_text(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        # Drop inline boilerplate, such as an ad in a span, from the block.
        content = [
            (data, element) for data, element in fragments if not element.inserted
        ]
        if any(data.strip() for data, _ in content):
            fragments = content
        text = _IRREGULAR_WHITESPACE_PATTERN.sub(
            " ", "".join(data for data, _ in fragments)
        ).strip()
        if text:
            link_chars = sum(
                _count_alphanumeric(data)
                for data, element in fragments
                if element.linked
            )
            first_element = next(element for data, element in fragments if data.strip())
            link_density = link_chars and link_chars / _count_alphanumeric(text)
            self.blocks.append(
                Block(text, link_density, *first_element[-3:], first_element.region)
            )
            self._after_sentence |= text.endswith((".", "!", "?"))

    def end_page(self) -> None:
        self.end_block()
        while len(self._open) > 1:
            self._pop()
        for i in self._threads.blocks_in_threads():
            self.blocks[i] = self.blocks[i]._replace(in_thread=True)

    def _pop(self) -> str:
        """Close the innermost open element and return its tag."""
        element = self._open.pop()
        self._open_count[element.tag] -= 1
        if element.number != self._open[-1].number:
            start = self._starts.pop(element.number)
            self._threads.examine(element.tag, element.container, self.blocks, start)
        return element.tag

    def _set_discussion_apart(self) -> None:
        """If the last block is a comment heading, mark it and the rest of its parent as boilerplate."""
        parent, heading = self._open[-1], self.blocks[-1]
        if not heading.link_density and _COMMENT_HEADING_PATTERN.fullmatch(
            heading.text
        ):
            self.blocks[-1] = heading._replace(region=len(self.regions))
            self._open[-1] = parent._replace(region=len(self.regions))
            self.regions.append(Region(Role.FIRM_NAME, parent.region))

    def _inside(
        self, parent: _Element, tag: str, attributes: dict[str, str]
    ) -> _Element:
        roles = list(infer_roles(tag, attributes))
        region = parent.region
        is_inline = self._is_inline(tag)
        if is_inline:
            # A name like "comment" is a syntax highlighting class in code and an anchor in a heading.
            in_code = self._open_count["pre"] or self._open_count["code"]
            is_boilerplate = (
                Role.FIRM_NAME in roles and not in_code and parent.block not in HEADINGS
            )
            roles = [Role.FIRM_NAME] if is_boilerplate else []
        elif tag == "footer" and parent.block in ("blockquote", "figure"):
            # This footer is a quote attribution, so it is not boilerplate.
            roles = []
        for role in roles:
            self.regions.append(Region(role, region))
            region = len(self.regions) - 1
        hidden = (
            parent.unseen
            or tag in _NON_CONTENT_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        if is_inline or parent.block in _NON_CONTENT_TAGS:
            return _Element(
                tag,
                region,
                hidden,
                in_link,
                parent.inserted or bool(roles),
                *parent[-3:]
            )
        return _Element(
            tag, region, hidden, in_link, False, tag, next(self._numbers), parent.number
        )

    def _is_block(self, tag: str) -> bool:
        """Return whether a tag is a block boundary. Always false inside non-content elements."""
        return not (
            self._is_inline(tag)
            or tag in _NON_CONTENT_TAGS
            or self._open[-1].block in _NON_CONTENT_TAGS
        )

    def _is_inline(self, tag: str) -> bool:
        if tag in _INLINE_TAGS or tag in _MATHML_TAGS:
            return True
        return (
            "-" in tag
            and tag not in _NON_CONTENT_TAGS
            and self._open[-1].block in _PHRASING_CONTAINER_TAGS
        )


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden. Collapsed ("until-found") sections count as visible."""
    return (
        attributes.get("hidden", "until-found") != "until-found"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or not _HIDDEN_CLASSES.isdisjoint(attributes.get("class", "").split())
    )
