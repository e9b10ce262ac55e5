"""Detect license notices using conditional compression.

A passage compresses better with a dictionary that contains similar text. Each candidate block is
compressed with every template as a raw Zstandard dictionary, and the templates are ranked by bytes
saved. This is fast and robust to line wrapping and small edits, but only approximate. The top
candidates are therefore aligned with the block word by word, which confirms the match and shows
exactly where a notice differs from the standard text.

SPDX tags need no approximate matching and are parsed first. Excerpts of long licenses are matched
next, and the remaining text is searched for license names, file headers and short licenses.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import chunks, map_batches
from ratebook.llm.corpus import doc_id, sanitize_text
from ratebook.llm.license_excerpts import (
    MIN_EXCERPT_WORDS,
    WINNING_SHARE,
    ExcerptMatcher,
    ExcerptPrefilter,
)
from ratebook.llm.license_templates import (
    LICENSE_CUE_PATTERN,
    TEMPLATES,
    TERMS,
    Template,
)
from ratebook.llm.license_wording import (
    Match,
    MatchingRun,
    Verdict,
    Word,
    compressor,
    encode_words,
    find_matching_runs,
    tokenize_words,
    get_normalized_words,
)
from ratebook.llm.spdx import parse_license_tags

# Each task caches results for this many passages to avoid matching duplicates again.
PASSAGE_CACHE_SIZE = 4096

# Long texts are scanned in slices of this many words, plus enough overlap for a whole license.
SLICE_WORDS = 1 << 16

# Matches right after a notice whose last word is only the prefix of another identifier.
_NAME_CONTINUATION_PATTERN = re.compile(
    r"-(?!only|or-later|licen[cs]e|style)[^\W_]", re.IGNORECASE
)

_FINDING_SCHEMA = """struct<license: string, start: int, end: int, bytes_saved: int, similarity: double,
    differences: array<struct<expected: string, found: string>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cue_pattern: str = LICENSE_CUE_PATTERN,
    min_similarity: float = 0.8,
    terms: Sequence[Template] = TERMS,
) -> DataFrame:
    """Return the `doc_id`, sorted distinct `licenses` and `findings` for each row.

    `templates` are matched in full around occurrences of `cue_pattern`; for `terms`, an excerpt is
    enough. A finding has the `license`, its `start` and `end` in code points, the `bytes_saved` (0
    for an SPDX tag), and the word-level `similarity` and `differences`. Case and punctuation are
    ignored. If several templates match a passage, the one with the highest score (matched minus
    unmatched words) is chosen, with ties going to the first listed.

    Null or empty texts have no findings, and long texts are scanned in overlapping slices. Rows
    are processed independently, so duplicate rows and null ids pass through. Empty input returns
    an empty result.
    """
    if not templates or not all(
        re.search(cue_pattern, t.text, re.IGNORECASE) for t in templates
    ):
        raise ValueError("there must be templates, and each must contain a cue")
    prefilter = ExcerptPrefilter(terms)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        matcher = LicenseMatcher(templates, cue_pattern, min_similarity, terms)
        for chunk in chunks(batches):
            texts = chunk["text"]
            findings = [[] for _ in range(len(chunk))]
            has_cue = pc.match_substring_regex(
                texts, f"spdx-|{cue_pattern}", ignore_case=True
            )
            for row in np.flatnonzero(prefilter.passes(texts) | np.asarray(has_cue)):
                findings[row] = matcher.find(texts[row].as_py())
            yield [chunk["doc_id"], findings]

    texts = docs.select(doc_id(), sanitize_text())
    scanned = map_batches(
        texts, scan_batches, f"doc_id bigint, findings array<{_FINDING_SCHEMA}>"
    )
    licenses = F.sort_array(F.array_distinct("findings.license")).alias("licenses")
    return scanned.select("doc_id", licenses, "findings")


class Finding(NamedTuple):
    """A confirmed license notice. Each difference is an (expected words, found words) pair."""

    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    differences: list[tuple[str, str]]


class _Wording(NamedTuple):
    license: str
    words: list[str]
    essential: set[str]
    min_similarity: float
    compressor: zstandard.ZstdCompressor
    # Search radius around a cue, in words. Rounded up so that templates can share blocks.
    reach: int

    @classmethod
    def of(cls, template: Template, min_similarity: float) -> "_Wording":
        words = get_normalized_words(template.text)
        required = set(get_normalized_words(template.essential))
        threshold = 1.0 if template.exact else min_similarity
        radius = 1 << len(words).bit_length()
        return cls(
            template.license, words, required, threshold, compressor(words), radius
        )

    def compare(self, block: list[str], cue_pos: int) -> Match | None:
        """Align the template with `block`, anchored at the cue. Return the best valid match, if any."""
        best, block_words = None, set(block)
        max_matched = sum(map(block_words.__contains__, self.words))
        if max_matched / len(self.words) < self.min_similarity:
            return None
        for template_pos in (
            i for i, word in enumerate(self.words) if word == block[cue_pos]
        ):
            runs = _find_anchored_runs(self.words, block, template_pos, cue_pos)
            matched_words = {
                word
                for start, _, size in runs
                for word in self.words[start : start + size]
            }
            match = Match.of(self.words, block, runs)
            if (
                match.similarity >= self.min_similarity
                and self.essential <= matched_words
            ):
                best = max(best or match, match)
        return best


class LicenseMatcher:
    """Detects licenses in a single text. Used by `scan_licenses`."""

    def __init__(
        self,
        templates: Sequence[Template],
        cue_pattern: str,
        min_similarity: float,
        terms: Sequence[Template] = TERMS,
    ):
        self._cues = re.compile(cue_pattern, re.IGNORECASE)
        self._wordings = [
            _Wording.of(template, min_similarity) for template in templates
        ]
        self._excerpts = ExcerptMatcher(terms, min_similarity)
        self._names = {t.license.lower(): t.license for t in (*templates, *terms)}
        self._plain = compressor([])
        self._reach = max(template.reach for template in self._wordings)
        self._overlap = 2 * max([self._reach, *(len(t.text.split()) for t in terms)])
        self._remembered: dict[tuple, list[Verdict]] = {}

    def find(self, text: str) -> list[Finding]:
        """Return the findings in `text`, ordered by position."""
        findings, cursor = [], 0
        for tag_start, terms in parse_license_tags(text, self._names):
            findings += self._worded(text, cursor, tag_start)
            for name, exception, start, cursor in terms:
                name = " WITH ".join(
                    filter(None, (self._names.get(name.lower(), name), exception))
                )
                findings.append(Finding(name, start, cursor, 0, 1.0, []))
        return [*findings, *self._worded(text, cursor, len(text))]

    def _worded(self, text: str, start: int, end: int) -> Iterator[Finding]:
        """Yield the findings in a span of text that contains no SPDX tag."""
        while tokens := list(
            islice(tokenize_words(text, start, end), SLICE_WORDS + self._overlap)
        ):
            # Start the next slice early enough that the blocks around its first cues are complete.
            cursor = max(SLICE_WORDS - self._reach, 1)
            for name, bytes_saved, match in self._verdicts(text, tokens):
                if match.start >= SLICE_WORDS:
                    break
                cursor = max(cursor, match.stop)
                span = tokens[match.start].start, tokens[match.stop - 1].end
                is_short = match.stop - match.start < MIN_EXCERPT_WORDS
                if not (is_short and _NAME_CONTINUATION_PATTERN.match(text, span[1])):
                    yield Finding(
                        name, *span, bytes_saved, match.similarity, match.differences
                    )
            start = tokens[cursor - 1].end if len(tokens) > SLICE_WORDS else end

    def _verdicts(self, text: str, tokens: list[Word]) -> Iterator[Verdict]:
        """Yield the excerpt matches in `tokens` and the notice matches between them, in order."""
        words = [token.spelling for token in tokens]
        cues = [
            cue.start()
            for cue in self._cues.finditer(text, tokens[0].start, tokens[-1].end)
        ]
        cues = np.unique(
            np.searchsorted([token.end for token in tokens], cues, side="right")
        )
        cursor = 0
        for start, stop in self._excerpts.passages(words):
            for result in self._once(self._excerpts.judge, words[start:stop]):
                result = result.moved(start)
                yield from self._notices(words, cues, cursor, result.match.start)
                yield result
                cursor = result.match.stop
        yield from self._notices(words, cues, cursor, len(words))

    def _notices(
        self, words: list[str], cues: np.ndarray, cursor: int, end: int
    ) -> Iterator[Verdict]:
        for cue_pos in cues[slice(*np.searchsorted(cues, [cursor, end]))].tolist():
            if cue_pos >= cursor:
                start = max(cue_pos - self._reach, cursor)
                stop = min(cue_pos + self._reach + 1, end)
                for result in self._once(
                    self._best_around, words[start:stop], cue_pos - start
                ):
                    yield result.moved(start)
                    cursor = start + result.match.stop

    def _once(
        self, match_fn: Callable[..., list], words: list[str], *args: int
    ) -> list[Verdict]:
        cache_key = sha256(" ".join(words).encode()).digest(), *args
        if cache_key not in self._remembered:
            if len(self._remembered) >= PASSAGE_CACHE_SIZE:
                self._remembered.clear()
            self._remembered[cache_key] = match_fn(words, *args)
        return self._remembered[cache_key]

    def _best_around(self, words: list[str], cue_pos: int) -> list[Verdict]:
        """Return the best confirmed notice that covers the word at `cue_pos`, if any."""
        blocks_by_radius, savings = {}, []
        for template in self._wordings:
            radius = template.reach
            if radius not in blocks_by_radius:
                block = encode_words(
                    words[max(cue_pos - radius, 0) : cue_pos + radius + 1]
                )
                blocks_by_radius[radius] = block, len(self._plain.compress(block))
            block, baseline_size = blocks_by_radius[radius]
            savings.append(baseline_size - len(template.compressor.compress(block)))

        confirmed, max_bytes_saved = [], 0
        for index in sorted(range(len(savings)), key=savings.__getitem__, reverse=True):
            template = self._wordings[index]
            bytes_saved = savings[index]
            if bytes_saved <= 0 or bytes_saved < WINNING_SHARE * max_bytes_saved:
                break
            start = max(cue_pos - template.reach, 0)
            if match := template.compare(
                words[start : cue_pos + template.reach + 1], cue_pos - start
            ):
                result = Verdict(template.license, bytes_saved, match).moved(start)
                confirmed.append((-match.merit, index, result))
                max_bytes_saved = max(max_bytes_saved, bytes_saved)
        return [result for *_, result in sorted(confirmed)[:1]]


def _find_anchored_runs(
    expected: list[str], block: list[str], template_pos: int, text_pos: int
) -> list[MatchingRun]:
    """Return the matching runs when `expected[template_pos]` is aligned with `block[text_pos]`."""
    after = _find_leading_runs(expected[template_pos + 1 :], block[text_pos + 1 :])
    before = _find_leading_runs(expected[:template_pos][::-1], block[:text_pos][::-1])
    return [
        *(
            (template_pos - a - size, text_pos - b - size, size)
            for a, b, size in reversed(before)
        ),
        (template_pos, text_pos, 1),
        *((template_pos + 1 + a, text_pos + 1 + b, size) for a, b, size in after),
    ]


def _find_leading_runs(expected: list[str], found: list[str]) -> list[MatchingRun]:
    """Return the leading runs, stopping where the rest would add more unmatched than matched words."""
    runs = find_matching_runs(expected, found[: len(expected) + len(expected) // 2 + 2])
    matched_counts = np.cumsum([0, *(size for *_, size in runs)])
    span_lengths = np.array([0, *(text_pos + size for _, text_pos, size in runs)])
    scores = 2 * matched_counts - span_lengths
    return runs[: np.flatnonzero(scores == scores.max())[-1]]
