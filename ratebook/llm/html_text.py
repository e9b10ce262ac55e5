"""Extract the main text of web pages with a two-pass block classifier (Pomikálek, 2011).

The first pass scores each block on its stop words, length, punctuation, link density and
surrounding markup. This classifies long prose and link lists, but leaves headings, short paragraphs
and captions undecided. Content and boilerplate both tend to be contiguous, so the second pass
assigns each undecided block the label of its nearest classified neighbours.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ratebook.llm.batches import map_chunks
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.html_blocks import PAGE, split_blocks
from ratebook.llm.html_markup import (
    HEADINGS,
    BOILERPLATE_REGION_SCORE,
    Block,
    BlockContext,
    score_markup,
)
from ratebook.llm.stop_words import STOP_WORDS

# Minimum absolute score needed to classify a block in the first pass.
DECISION_THRESHOLD = 3

# Function words and sentence punctuation each score 1. The remaining signals score as follows.
LONG_PROSE_SCORE = 2
LONG_NON_PROSE_SCORE = -3
HIGH_LINK_DENSITY_SCORE = -3
CONSENT_NOTICE_SCORE = -4
COPYRIGHT_LINE_SCORE = -5

# Frequent words tend to be short in any language, so use short words when no stop word list applies.
MAX_FUNCTION_WORD_LENGTH = 3

# Thai, Lao, Burmese, Khmer, kana and Han have no spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff"
_WORD_PATTERN = re.compile(
    rf"[^\W\d_{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
_TEXT_CHUNK_PATTERN = re.compile(r".{1,65536}\S{0,64}")
_IDEOGRAPH_PATTERN = re.compile(r"[\u3400-\u9fff]")
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…؟।](?<=[^\s\d.]{2}.)["'»”’)]*(?!\S)|[。！？]"""
)

# Standard phrases in ad labels, cookie notices and copyright lines.
_AD_LABEL_PATTERN = re.compile(
    r"\W{0,4}(?:advertisement|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidade?"
    r"|(?:article|story) continues below(?: this)?(?: ad| advertisement)?)\W{0,4}",
    re.IGNORECASE,
)
_CONSENT_PATTERN = re.compile(
    r"(?:we use|(?:this|our) (?:web)?site uses|wir (?:verwenden|nutzen)|nous utilisons|utilizamos"
    r"|diese (?:web)?se?ite (?:verwendet|nutzt)|ce site utilise|este siti?[eo](?: web)? utiliza)"
    r"(?: [\w-]{1,20}){0,4} cookies",
    re.IGNORECASE,
)
_COPYRIGHT_PATTERN = re.compile(
    r"©|^copyright (?:\(c\) )?\d{4}|all rights reserved|alle rechte vorbehalten"
    r"|tous droits réservés|todos l?os d(?:erech|ireit)os reservados"
)

# List items and table cells.
_ITEM_TAGS = frozenset("dd dt li td th".split())


class Label(Enum):
    """Block labels from the first pass. PROMISING and UNCLEAR are undecided."""

    CONTENT = auto()
    BOILERPLATE = auto()
    PROMISING = auto()
    UNCLEAR = auto()


@dataclass(slots=True)
class ScoredBlock:
    """A block with its markup context, total score and current label."""

    block: Block
    setting: BlockContext
    evidence: int
    label: Label


class _WordCounts(NamedTuple):
    total: int
    ascii: int
    listed: int
    short: int


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, with each ideograph counting as three."""

    long_from: int = 200
    min_words: int = 6
    stop_word_density: float = 0.1
    many_links: float = 0.33
    only_links: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS

    def main_blocks(self, html: str) -> list[str]:
        """Return the text of each content block, in document order."""
        scored_blocks = self.first_pass(html)
        # Ads and menus interrupt content without ending it, so exclude them as neighbours.
        _resolve_undecided_blocks(
            [
                scored
                for scored in scored_blocks
                if scored.setting.weight > BOILERPLATE_REGION_SCORE
            ]
        )
        return [
            scored.block.text
            for scored in scored_blocks
            if scored.label is Label.CONTENT
        ]

    def first_pass(self, html: str) -> list[ScoredBlock]:
        """Score every visible block of a page and label it from its own score."""
        blocks, regions = split_blocks(html)
        prose_scores = list(
            map(self._prose_evidence, blocks, self._have_function_words(blocks))
        )
        contexts = score_markup(blocks, regions, [score > 0 for score in prose_scores])
        link_scores = self._link_evidence(blocks, contexts)
        return list(
            map(self._judge, blocks, contexts, map(add, prose_scores, link_scores))
        )

    def _have_function_words(self, blocks: Sequence[Block]) -> list[bool]:
        word_counts = [self._count_words(block.text) for block in blocks]
        min_density = self.stop_word_density
        page_has_stop_words = (
            sum(counts.listed - min_density * counts.total for counts in word_counts)
            >= 0
        )

        def meets_thresholds(counts: _WordCounts) -> bool:
            stop_list_applies = page_has_stop_words and 2 * counts.ascii > counts.total
            n_function_words = (
                counts.listed if stop_list_applies else max(counts.listed, counts.short)
            )
            return (
                counts.total >= self.min_words
                and n_function_words >= min_density * counts.total
            )

        return list(map(meets_thresholds, word_counts))

    def _count_words(self, text: str) -> _WordCounts:
        counts = [0] * len(_WordCounts._fields)
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
            words = _WORD_PATTERN.findall(chunk[0].lower())
            stop_words = list(filter(self.stop_words.__contains__, words))
            short_words = [
                word for word in words if len(word) <= MAX_FUNCTION_WORD_LENGTH
            ]
            # Require two distinct words, since a single repeated word does not indicate prose.
            match_counts = (
                len(matches) if len(set(matches)) > 1 else 0
                for matches in (stop_words, short_words)
            )
            counts = list(
                map(
                    add,
                    counts,
                    (len(words), sum(map(str.isascii, words)), *match_counts),
                )
            )
        return _WordCounts(*counts)

    def _prose_evidence(self, block: Block, has_function_words: bool) -> int:
        n_signals = has_function_words + bool(_SENTENCE_END_PATTERN.search(block.text))
        if self._is_long(block.text):
            return n_signals + LONG_PROSE_SCORE if n_signals else LONG_NON_PROSE_SCORE
        return n_signals

    def _is_long(self, text: str) -> bool:
        chars_needed = self.long_from - len(text)
        return (
            chars_needed <= 0
            or 2 * len(_IDEOGRAPH_PATTERN.findall(text)) >= chars_needed
        )

    def _link_evidence(
        self, blocks: Sequence[Block], contexts: Sequence[BlockContext]
    ) -> list[int]:
        """Score link density, with lower penalties for an article's headings, sentences and items."""
        excess_link_chars = Counter()
        for block in blocks:
            if block.tag in _ITEM_TAGS:
                excess_link_chars[block.container] += len(block.text) * (
                    block.link_density - self.only_links
                )

        def score_links(block: Block, ctx: BlockContext) -> int:
            if block.link_density <= self.many_links or (
                ctx.article and block.tag in HEADINGS
            ):
                return 0
            is_sentence = (
                block.tag == "p" and block.link_density < 1 and block.text.endswith(".")
            )
            is_item = (
                block.tag in _ITEM_TAGS and excess_link_chars[block.container] <= 0
            )
            is_article_text = ctx.article and (is_sentence or is_item)
            return (
                HIGH_LINK_DENSITY_SCORE
                if is_article_text or block.link_density <= self.only_links
                else BOILERPLATE_REGION_SCORE
            )

        return list(map(score_links, blocks, contexts))

    def _notice_evidence(self, text: str) -> int:
        is_copyright_line = not self._is_long(text) and _COPYRIGHT_PATTERN.search(
            text.lower()
        )
        return (
            COPYRIGHT_LINE_SCORE
            if is_copyright_line
            else CONSENT_NOTICE_SCORE * bool(_CONSENT_PATTERN.match(text))
        )

    def _judge(self, block: Block, ctx: BlockContext, text_score: int) -> ScoredBlock:
        if block.tag in ("div", "p") and _AD_LABEL_PATTERN.fullmatch(block.text):
            ctx = BlockContext(BOILERPLATE_REGION_SCORE, 0, False)
        score = text_score + ctx.weight
        if not ctx.article:
            score += self._notice_evidence(block.text)
        if abs(score) >= DECISION_THRESHOLD:
            label = Label.CONTENT if score > 0 else Label.BOILERPLATE
        else:
            label = (
                Label.PROMISING if score == DECISION_THRESHOLD - 1 else Label.UNCLEAR
            )
        return ScoredBlock(block, ctx, score, label)


def extract_main_text(
    pages_df: DataFrame,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
    separator: str = "\n",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Extract the main text from `html`, returning `passthrough_cols`, `text` and `n_blocks`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with `separator`. Null pages, empty pages and pages without content produce empty text. Rows are
    processed independently, so duplicate rows and null IDs pass through, and an empty input returns
    an empty result. Pages are never truncated, and run time is linear in page length.
    """
    html_df = pages_df.select(*passthrough_cols, sanitize_text("html"))

    def extract_blocks(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:-1],
            list(map(rules.main_blocks, batch["html"].to_pylist())),
        ]

    schema = (
        StructType(html_df.schema.fields[:-1])
        .add("blocks", ArrayType(StringType()))
        .toDDL()
    )
    return map_chunks(html_df, extract_blocks, schema, text="html").select(
        *passthrough_cols,
        F.array_join("blocks", separator).alias("text"),
        F.size("blocks").alias("n_blocks"),
    )


def _resolve_undecided_blocks(scored_blocks: Sequence[ScoredBlock]) -> None:
    """Label undecided blocks in place. PROMISING blocks resolve first and then count as classified."""
    _seed_content_blocks(scored_blocks)
    _propagate_neighbour_labels(scored_blocks, Label.PROMISING)
    _propagate_neighbour_labels(scored_blocks, Label.UNCLEAR)


def _propagate_neighbour_labels(
    scored_blocks: Sequence[ScoredBlock], pending_label: Label
) -> None:
    """Relabel `pending_label` blocks from their neighbours, breaking ties by relation to content.

    A heading is kept with the content after it, and a PROMISING block with the rest of its article.
    """
    content_blocks = [
        scored for scored in scored_blocks if scored.label is Label.CONTENT
    ]
    content_articles = {scored.setting.article for scored in content_blocks} - {0}
    content_containers = {scored.block.container for scored in content_blocks} - {PAGE}
    container_tag_pairs = {
        (scored.block.container, scored.block.tag) for scored in content_blocks
    }

    def is_related_to_content(scored: ScoredBlock) -> bool:
        block = scored.block
        if scored.setting.article in content_articles or content_containers & {
            block.container,
            block.element,
        }:
            return True
        # Sharing only the page root with content is a weak signal, so the tag must match as well.
        return (
            scored.evidence > 0 and (block.container, block.tag) in container_tag_pairs
        )

    prev_flags = _preceded_by_content(scored_blocks, content_articles)
    next_flags = _preceded_by_content(reversed(scored_blocks), content_articles)[::-1]
    for scored, prev_is_content, next_is_content in zip(
        scored_blocks, prev_flags, next_flags
    ):
        is_heading = scored.block.tag in HEADINGS
        if is_heading and next_is_content and scored.label is not Label.BOILERPLATE:
            scored.label = Label.CONTENT
        elif scored.label is pending_label:
            is_content = (
                next_is_content
                if is_heading or prev_is_content == next_is_content
                else is_related_to_content(scored)
            )
            is_content |= (
                pending_label is Label.PROMISING
                and scored.setting.article in content_articles
            )
            # Keep an article's title: only a byline or a row of links can separate it from the body.
            is_content |= scored.block.tag == "h1" and is_related_to_content(scored)
            scored.label = Label.CONTENT if is_content else Label.BOILERPLATE


def _seed_content_blocks(scored_blocks: Sequence[ScoredBlock]) -> None:
    """Seed label propagation by marking the best block of each article, or else the page, as content.

    Otherwise, text made up only of short blocks would be dropped. A secondary article is seeded
    only from a PROMISING block, since it may contain nothing but a short caption.
    """
    candidates = [
        scored for scored in scored_blocks if scored.label is not Label.BOILERPLATE
    ]
    candidates.sort(key=lambda scored: (scored.evidence, len(scored.block.text)))
    for article, best in {
        scored.setting.article: scored for scored in candidates
    }.items():
        if article and (best.setting.leads or best.label is Label.PROMISING):
            best.label = Label.CONTENT
    heading_containers = {
        scored.block.container for scored in candidates if scored.block.tag in HEADINGS
    }

    def rank_seed(scored: ScoredBlock) -> tuple[bool, ...]:
        return (
            scored.setting.weight >= 0,
            scored.block.container in heading_containers,
            scored.block.tag == "p",
        )

    likely_content = [
        scored for scored in candidates if scored.evidence > 0 or scored.setting.article
    ]
    if likely_content and all(
        scored.label is not Label.CONTENT for scored in likely_content
    ):
        max(reversed(likely_content), key=rank_seed).label = Label.CONTENT


def _preceded_by_content(
    scored_blocks: Iterable[ScoredBlock], content_articles: set[int]
) -> list[bool]:
    """Flag blocks whose previous classified block is content. Entering a content article also counts."""
    flags, prev_is_content, article = [], False, 0
    for scored in scored_blocks:
        if scored.setting.article != article:
            article = scored.setting.article
            prev_is_content = prev_is_content or article in content_articles
        flags.append(prev_is_content)
        if scored.label is Label.CONTENT or scored.label is Label.BOILERPLATE:
            prev_is_content = scored.label is Label.CONTENT
    return flags
