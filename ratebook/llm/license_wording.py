"""Tokenization, compression and template alignment helpers for license detection."""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import xxhash
import zstandard

# Split letters from numbers so that "GPLv3" tokenizes the same as "GPL, version 3.0".
_WORD_PATTERN = re.compile(
    r"(?:v(?:ersion)?\W{0,16})?(\d+(?:\.\d+)*)|[^\W\d_]+?(?=v\d)|[^\W\d_]+", re.I
)
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "license",
    "licensed": "license",
    "noderivs": "noderivatives",
}

# A run of matching words: (template offset, text offset, length).
MatchingRun = tuple[int, int, int]


class Word(NamedTuple):
    """A normalized word and its character offsets in the text."""

    spelling: str
    start: int
    end: int


class Match(NamedTuple):
    """A match on words `start` to `stop`. Its score, `merit`, is matched minus unmatched words."""

    merit: int
    start: int
    stop: int
    similarity: float
    differences: list[tuple[str, str]]

    @classmethod
    def of(
        cls, expected: Sequence[str], found: Sequence[str], runs: Sequence[MatchingRun]
    ) -> "Match":
        """Build a match by diffing all of `expected` against the part of `found` that `runs` span."""
        start = runs[0][1]
        stop = runs[-1][1] + runs[-1][2]
        n_matched = sum(size for *_, size in runs)
        gaps = (
            (
                expected[template_pos + size : next_template_pos],
                found[text_pos + size : next_text_pos],
            )
            for (template_pos, text_pos, size), (
                next_template_pos,
                next_text_pos,
                _,
            ) in pairwise([(0, start, 0), *runs, (len(expected), stop, 0)])
        )
        differences = [
            (" ".join(removed), " ".join(added))
            for removed, added in gaps
            if removed or added
        ]
        score = 3 * n_matched - len(expected) - (stop - start)
        return cls(
            score,
            start,
            stop,
            n_matched / max(len(expected), stop - start),
            differences,
        )


class Verdict(NamedTuple):
    """A confirmed match and the bytes saved by using its template as a compression dictionary."""

    license: str
    bytes_saved: int
    match: Match

    def moved(self, offset: int) -> "Verdict":
        """Return a copy with the match positions shifted by `offset` words."""
        _, start, stop, *_ = self.match
        return self._replace(
            match=self.match._replace(start=start + offset, stop=stop + offset)
        )


def tokenize_words(text: str, start: int, end: int) -> Iterator[Word]:
    """Yield the lowercased words of `text[start:end]`, without punctuation or version prefixes."""
    for match in _WORD_PATTERN.finditer(text, start, end):
        word = (match[1] or match[0]).lower().removesuffix(".0")
        yield Word(_CANONICAL_SPELLINGS.get(word, word), *match.span())


def get_normalized_words(text: str) -> list[str]:
    """Return all normalized words in `text`, without their offsets."""
    return [word.spelling for word in tokenize_words(text, 0, len(text))]


def encode_words(words: Sequence[str]) -> bytes:
    """Hash each word to eight bytes for compression, so short and long words have equal weight."""
    # Pad the end: Zstandard stores very short inputs uncompressed and never matches the last bytes.
    return b"".join(map(xxhash.xxh3_64_digest, words)) + bytes(32)


def compressor(words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor that uses `words` as a raw dictionary."""
    # Pad the start too: Zstandard finds no match at the very beginning of a dictionary.
    dictionary_bytes = bytes(8) + encode_words(words)
    table_bits = max(len(dictionary_bytes).bit_length(), 10)
    parameters = zstandard.ZstdCompressionParameters(
        window_log=max(table_bits + 1, 17),
        hash_log=table_bits,
        chain_log=table_bits,
        search_log=4,
        min_match=6,
        strategy=zstandard.STRATEGY_LAZY2,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def find_matching_runs(
    expected: Sequence[str], found: Sequence[str]
) -> list[MatchingRun]:
    """Return the matching runs of a word alignment. Takes quadratic time, so keep inputs short."""
    return SequenceMatcher(None, expected, found, autojunk=False).get_matching_blocks()[
        :-1
    ]
