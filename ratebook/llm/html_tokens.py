"""Splitting a web page into tags and text, in linear time however broken it is.

The parser of the standard library takes quadratic time on unterminated tags in many Python
versions, so a single page could stall its task.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# As in a browser, markup that is never terminated runs to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <!(?=--).*?(?:--!?>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Elements whose content is not markup, and not shown as text either.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}

# Python refuses to convert so long a number. A browser shows the replacement character.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """A start tag with its attributes, or an end tag, which has None for them."""

    name: str
    attributes: dict[str, str] | None


def tokens(page: str) -> Iterator[Tag | str]:
    """The tags and the decoded text of a page, without comments, scripts and styles."""
    page = _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", page)
    done = 0
    while markup := _MARKUP_PATTERN.search(page, done):
        if markup.start() > done:
            yield html.unescape(page[done : markup.start()])
        done = markup.end()
        is_end, name, rest = markup.groups()
        if not name:
            continue
        name = name.lower()
        if not is_end:
            pairs = _ATTRIBUTE_PATTERN.findall(rest)
            yield Tag(
                name, {key.lower(): "".join(spellings) for key, *spellings in pairs}
            )
        if is_end or rest == "/" or rest.endswith((" /", '"/', "'/")):
            yield Tag(name, None)
        elif name in _RAW_TEXT_END_PATTERNS:
            done = _RAW_TEXT_END_PATTERNS[name].search(page, done).start()
    yield html.unescape(page[done:])
