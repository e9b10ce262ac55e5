"""Detect comment threads from their structure on pages whose markup does not identify them.

Comment text looks like any other prose, so detection relies on repetition: sibling elements with
the same tag that each start with an author and a timestamp, or end with a reply link.
"""

import re
from collections.abc import Iterator, Sequence

from ratebook.llm.html_markup import Block

# Maximum length of a byline or a row of links, in characters.
MAX_POST_MARKER_LENGTH = 80

_POST_TAGS = frozenset("article div li table tr".split())

# Byline and reply link patterns for English, German, French, Spanish and Portuguese.
_RELATIVE_TIME_PATTERN = (
    r"(?:\d+|an?) (?:second|minute|min|hour|day|week|month|year)s? ago"
    r"|vor \d+ (?:minuten?|stunden?|tag(?:en)?|wochen?|monat(?:en)?|jahr(?:en)?)"
    r"|il y a \d+ (?:minute|heure|jour|semaine|moi|an)s?"
    r"|(?:hace|há) \d+ (?:minuto|hora|d[ií]a|semana|mes|mese|a[nñ]o)s?"
)
_ATTRIBUTION_VERB_PATTERN = "wrote|says|said|commented|replied|schrieb|sagt|a écrit|dit|escribió|dice|escreveu|disse"
_REPLY_PATTERN = re.compile(
    r"\b(?:reply|antworten|répondre|responder)\b", re.IGNORECASE
)

# Exclude article datelines and live blog timestamps, which do not name a commenter.
_POST_BYLINE_PATTERN = re.compile(
    r"(?!(?:about|by|last|posted|published|updated)\b)[^\W\d]"
    rf".*\b(?:(?:{_RELATIVE_TIME_PATTERN})\b|(?:{_ATTRIBUTION_VERB_PATTERN})\b.*\d:\d\d)",
    re.IGNORECASE,
)


class ThreadFinder:
    """Inspects each element as it is closed and records those that form a comment thread."""

    def __init__(self):
        self._first_of_kind: dict[tuple, range] = {}
        self._stops: dict[int, int] = {}

    def examine(
        self, tag: str, container: int, blocks: Sequence[Block], start: int
    ) -> None:
        """Record the element spanning `blocks[start:]` in `container` if it looks like a comment."""
        # An element that starts with a thread is the thread's wrapper, not a post.
        if tag not in _POST_TAGS or len(blocks) - start < 2 or start in self._stops:
            return
        markers = _is_post_byline(blocks[start], blocks[start + 1]), _is_reply_link(
            blocks[-1]
        )
        if any(markers):
            post_span = range(start, len(blocks))
            first_span = self._first_of_kind.setdefault(
                (container, tag, markers), post_span
            )
            if first_span is not post_span:
                self._stops.update(
                    {span.start: span.stop for span in (first_span, post_span)}
                )

    def blocks_in_threads(self) -> Iterator[int]:
        """Yield the index of every comment block, in order and without duplicates."""
        next_index = 0
        for start, stop in sorted(self._stops.items()):
            yield from range(max(start, next_index), stop)
            next_index = max(next_index, stop)


def _is_post_byline(first: Block, second: Block) -> bool:
    """Return whether `first` starts a comment byline. The timestamp may be in `second`."""
    lines = (
        first.text,
        f"{first.text[:MAX_POST_MARKER_LENGTH]} {second.text[:MAX_POST_MARKER_LENGTH]}",
    )
    candidates = (
        line
        for line in lines
        if len(line) <= MAX_POST_MARKER_LENGTH and not line.endswith(".")
    )
    return any(map(_POST_BYLINE_PATTERN.match, candidates))


def _is_reply_link(block: Block) -> bool:
    is_row_of_links = (
        len(block.text) <= MAX_POST_MARKER_LENGTH and block.link_density > 0.5
    )
    return is_row_of_links and bool(_REPLY_PATTERN.search(block.text))
