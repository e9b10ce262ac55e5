"""Parser for SPDX tags, such as `SPDX-License-Identifier: MIT AND (GPL-3.0-only OR Apache-2.0)`.

Tags are machine-readable, so they are parsed by their grammar and never fuzzy-matched. Any
identifier is accepted, even if there is no template for its license. Package metadata uses the
same expressions in a plain "license" field.
"""

import re
from collections.abc import Container, Iterator
from typing import NamedTuple

_SPACE = r"[^\S\n]"
_IDENTIFIER = r"(?:DocumentRef-[\w.-]+:)?[A-Za-z\d](?:[A-Za-z\d.-]*[A-Za-z\d])?\+?"

# A lowercase operator matches only if it is not followed by a plain lowercase word.
_NOT_FOLLOWED_BY_PROSE = rf"(?!{_SPACE}+[a-z]+(?![\w-]))"
_EXCEPTION = rf"{_SPACE}+(?:WITH|with{_NOT_FOLLOWED_BY_PROSE}){_SPACE}+({_IDENTIFIER})"
_LICENSE = rf"(?:{_SPACE}|\()*(({_IDENTIFIER})(?:{_EXCEPTION})?)"

_TAG = rf"(?i:SPDX-Licen[cs]e-Identifier){_SPACE}*:"
_FIELD = rf"""(?i:licen[cs]e(?:-expression)?)["']?{_SPACE}*[:=](?:{_SPACE}*["'])?"""
_FIRST_LICENSE = re.compile(f"(?:{_TAG}|{_FIELD}){_LICENSE}")
_NEXT_LICENSE = re.compile(
    rf"(?:{_SPACE}|\))+(?:AND|OR|(?:and|or){_NOT_FOLLOWED_BY_PROSE})(?={_SPACE}|\(){_LICENSE}"
)


class LicenseTerm(NamedTuple):
    """A license in an SPDX expression, with its optional exception and character offsets."""

    license: str
    exception: str | None
    start: int
    end: int


def parse_license_tags(
    text: str, known_ids: Container[str]
) -> Iterator[tuple[int, list[LicenseTerm]]]:
    """Yield the start offset and license terms of each tag in `text`.

    A plain license field may contain free text, so it is accepted only if it lists multiple
    licenses and at least one lowercased identifier is in `known_ids`.
    """
    offset = 0
    while match := _FIRST_LICENSE.search(text, offset):
        start, is_tag, terms = match.start(), match[0].upper().startswith("SPDX"), []
        while match:
            terms.append(LicenseTerm(match[2], match[3], *match.span(1)))
            offset = match.end()
            match = _NEXT_LICENSE.match(text, offset)
        if is_tag or (
            len(terms) > 1 and any(term.license.lower() in known_ids for term in terms)
        ):
            yield start, terms
        else:
            offset = terms[-1].start
