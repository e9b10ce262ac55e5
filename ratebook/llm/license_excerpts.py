"""Detect full or partial copies of long license texts, with or without their titles.

A candidate passage is a cluster of seeds, which are word n-grams that occur in a license. It is
split into blocks, and each block is compressed using each license as the dictionary. Licenses that
compress any block well enough are shortlisted and aligned with the whole passage. This distinguishes
licenses with shared paragraphs, such as the GNU family, if the passage has one they do not share.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ratebook.llm.batches import hash_ngrams, hash_words, split_words, iter_word_slices
from ratebook.llm.license_templates import Template
from ratebook.llm.license_wording import (
    Match,
    MatchingRun,
    Verdict,
    compressor,
    encode_words,
    find_matching_runs,
    get_normalized_words,
)

# Must exceed the warranty disclaimer shared by nearly all licenses (up to 30 consecutive words).
MIN_EXCERPT_WORDS = 35

SEED_WORDS = 4
MAX_GAP_WORDS = 24
BLOCK_WORDS = 96

# Shortlist a template if its compression savings on a block are at least this share of the best.
WINNING_SHARE = 0.5

# Lowercases ASCII letters and maps all other bytes to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()


class ExcerptPrefilter:
    """Vectorized prefilter for texts with two seed matches close enough to be part of an excerpt."""

    def __init__(self, terms: Sequence[Template]):
        words, row_ids = split_words(
            pa.array([template.text for template in terms], pa.string()),
            _LETTER_TRANSLATION_TABLE,
        )
        self._seeds = np.unique(hash_ngrams(hash_words(words), row_ids, SEED_WORDS)[1])
        self._vocabulary = words.unique()

    def passes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a license excerpt."""
        mask = np.zeros(len(texts), bool)
        for words, row_ids, *_ in iter_word_slices(
            texts, _LETTER_TRANSLATION_TABLE, MIN_EXCERPT_WORDS + SEED_WORDS
        ):
            # Seeds consist of consecutive in-vocabulary words, so only those words need hashing.
            in_vocab_positions = np.flatnonzero(pc.is_in(words, self._vocabulary))
            run_ids = (
                in_vocab_positions
                - np.arange(len(in_vocab_positions))
                + row_ids[in_vocab_positions]
            )
            starts, ngram_hashes = hash_ngrams(
                hash_words(words.take(in_vocab_positions)), run_ids, SEED_WORDS
            )
            seed_positions = in_vocab_positions[
                starts[np.isin(ngram_hashes, self._seeds)]
            ]
            mask[
                row_ids[
                    seed_positions[1:][np.diff(seed_positions) <= MIN_EXCERPT_WORDS]
                ]
            ] = True
        return mask


class _Terms(NamedTuple):
    license: str
    words: list[str]
    seeds: dict[tuple[str, ...], list[int]]
    compressor: zstandard.ZstdCompressor

    @classmethod
    def of(cls, template: Template) -> "_Terms":
        words = get_normalized_words(template.text)
        seed_index = defaultdict(list)
        for pos, seed in enumerate(_seeds(words)):
            seed_index[seed].append(pos)
        return cls(template.license, words, seed_index, compressor(words))


class ExcerptMatcher:
    """Finds excerpts of the license templates in `terms` within tokenized text."""

    def __init__(self, terms: Sequence[Template], min_similarity: float):
        self._terms = list(map(_Terms.of, terms))
        self._seeds = set().union(*(template.seeds for template in self._terms))
        self._plain = compressor([])
        self._min_similarity = min_similarity

    def passages(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield the (start, stop) word offsets of each candidate passage."""
        seed_positions = np.flatnonzero(
            list(map(self._seeds.__contains__, _seeds(words)))
        )
        split_indices = (
            np.flatnonzero(np.diff(seed_positions) > MAX_GAP_WORDS + SEED_WORDS) + 1
        )
        for starts in (
            np.split(seed_positions, split_indices) if len(seed_positions) else ()
        ):
            if starts[-1] + SEED_WORDS - starts[0] >= MIN_EXCERPT_WORDS:
                yield int(starts[0]), int(starts[-1]) + SEED_WORDS

    def judge(self, passage: list[str]) -> list[Verdict]:
        """Find non-overlapping excerpts by greedily taking the best matches and rescanning the gaps."""
        verdicts, pending_spans = [], [(0, len(passage))]
        while pending_spans:
            start, stop = pending_spans.pop()
            matched_spans = []
            for verdict in self._confirmed(passage[start:stop]):
                verdict = verdict.moved(start)
                _, low, high, *_ = verdict.match
                if all(
                    high <= other_low or other_high <= low
                    for other_low, other_high in matched_spans
                ):
                    verdicts.append(verdict)
                    matched_spans.append((low, high))
            if matched_spans:
                adjacent_spans = pairwise(
                    [(start, start), *sorted(matched_spans), (stop, stop)]
                )
                gaps = ((low, high) for (_, low), (high, _) in adjacent_spans)
                pending_spans += [
                    (low, high) for low, high in gaps if high - low >= MIN_EXCERPT_WORDS
                ]
        return sorted(verdicts, key=lambda verdict: verdict.match.start)

    def _confirmed(self, words: list[str]) -> list[Verdict]:
        """Shortlist licenses by compression savings and return their aligned excerpts, best first."""
        blocks = (
            encode_words(words[i : i + BLOCK_WORDS])
            for i in range(0, len(words), BLOCK_WORDS)
        )
        compressors = [self._plain, *(template.compressor for template in self._terms)]
        sizes = np.array(
            [[len(codec.compress(block)) for codec in compressors] for block in blocks]
        )
        savings = sizes[:, :1] - sizes[:, 1:]
        is_shortlisted = (
            savings >= WINNING_SHARE * savings.max(axis=1, keepdims=True)
        ).any(axis=0)
        verdicts = []
        for template_index in np.flatnonzero(is_shortlisted):
            terms = self._terms[template_index]
            matches = (
                self._best_part(terms, words, chain)
                for chain in _chain_matching_runs(terms, words)
            )
            for match in filter(None, matches):
                block_slice = slice(
                    match.start // BLOCK_WORDS, (match.stop - 1) // BLOCK_WORDS + 1
                )
                verdicts.append(
                    Verdict(
                        terms.license,
                        int(savings[block_slice, template_index].sum()),
                        match,
                    )
                )
        return sorted(verdicts, key=lambda verdict: -verdict.match.merit)

    def _best_part(
        self, terms: _Terms, words: list[str], chain: list[MatchingRun]
    ) -> Match | None:
        """Return the subchain scoring highest against the similarity threshold, or None if too short."""
        best, score, first = (0.0, 0, 0), 0.0, 0
        for last, (template_pos, text_pos, length) in enumerate(chain):
            if last:
                prev_template_pos, prev_text_pos, prev_length = chain[last - 1]
                gap = (
                    max(template_pos - prev_template_pos, text_pos - prev_text_pos)
                    - prev_length
                )
                score -= self._min_similarity * gap
            if score < 0:
                score, first = 0.0, last
            score += max(1 - self._min_similarity, 1e-6) * length
            best = max(best, (score, first, last + 1))
        runs = chain[best[1] : best[2]]
        if sum(length for *_, length in runs) < MIN_EXCERPT_WORDS:
            return None
        template_start = runs[0][0]
        template_end = runs[-1][0] + runs[-1][2]
        runs = [
            (template_pos - template_start, text_pos, length)
            for template_pos, text_pos, length in runs
        ]
        return Match.of(terms.words[template_start:template_end], words, runs)


def _seeds(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(SEED_WORDS)))


def _chain_matching_runs(
    terms: _Terms, words: list[str]
) -> Iterator[list[MatchingRun]]:
    """Yield chains of matching word runs that are close together in both the template and the text."""
    chain, text_pos, template_end, text_end = [], 0, 0, 0
    while text_pos < len(words):
        seed_hits = terms.seeds.get(tuple(words[text_pos : text_pos + SEED_WORDS]), ())
        match_lengths = {
            pos: _match_length(terms.words, pos, words, text_pos) for pos in seed_hits
        }
        can_extend = bool(chain) and text_pos - text_end <= MAX_GAP_WORDS
        extensions = [
            pos
            for pos in seed_hits
            if can_extend and 0 <= pos - template_end <= MAX_GAP_WORDS
        ]
        template_pos = max(extensions or seed_hits, key=match_lengths.get, default=None)
        # Licenses repeat phrases, so a short match elsewhere in the template does not end the chain.
        if template_pos is None or (
            can_extend
            and not extensions
            and match_lengths[template_pos] < 3 * SEED_WORDS
        ):
            text_pos += 1
            continue
        if extensions:
            gap_runs = find_matching_runs(
                terms.words[template_end:template_pos], words[text_end:text_pos]
            )
            chain += [
                (template_end + template_offset, text_end + text_offset, length)
                for template_offset, text_offset, length in gap_runs
            ]
        elif chain:
            yield chain
            chain = []
        chain.append((template_pos, text_pos, match_lengths[template_pos]))
        template_end, text_end = (
            template_pos + match_lengths[template_pos],
            text_pos + match_lengths[template_pos],
        )
        text_pos = text_end
    if chain:
        yield chain


def _match_length(
    template_words: list[str], template_pos: int, text_words: list[str], text_pos: int
) -> int:
    length = SEED_WORDS
    max_length = min(len(template_words) - template_pos, len(text_words) - text_pos)
    while (
        length < max_length
        and template_words[template_pos + length] == text_words[text_pos + length]
    ):
        length += 1
    return length
