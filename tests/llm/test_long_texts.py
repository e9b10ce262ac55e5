"""Check that processing long texts in slices preserves results and bounds memory usage."""

import multiprocessing
import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm import batches, decontamination, divergence, frequencies, ppm, unigram
from ratebook.llm.html_text import BlockRules
from ratebook.llm.license_excerpts import ExcerptPrefilter
from ratebook.llm.license_templates import LICENSE_CUE_PATTERN, TEMPLATES, TERMS
from ratebook.llm.licenses import LicenseMatcher
from ratebook.llm.quality_classifier import NgramFeatureHasher
from ratebook.llm.screen import Screen
from ratebook.llm.simhash import fingerprint
from tests.llm.texts import prose


def scan_for_licenses(texts):
    ExcerptPrefilter(TERMS).passes(texts)
    return LicenseMatcher(TEMPLATES, LICENSE_CUE_PATTERN, 0.8).find(texts[0].as_py())


def lookup_all_items(slices, item_type):
    """Run each slice against an empty lookup table, so every item is treated as rare."""
    empty_table = pa.table(
        {"item": pa.array([], item_type), "value": pa.array([], pa.float64())}
    )
    for items, rows in slices:
        frequencies._Lookup.of(empty_table).sum_by_row(items, rows)


def to_record_batch(texts):
    return pa.record_batch({"document": ["only"], "text": texts})


EMPTY_SCREEN = Screen(SimpleNamespace(value=np.zeros(1, np.int64)))

WORKLOADS = {
    "licenses": scan_for_licenses,
    "grams": lambda texts: lookup_all_items(ppm._extract_ngrams(texts, 4), pa.int64()),
    "words": lambda texts: lookup_all_items(unigram._iter_tokens(texts), pa.string()),
    "fingerprint": lambda texts: fingerprint(batches.to_utf8_bytes(texts)[0], 3),
    "leaks": lambda texts: list(
        decontamination._find_shingle_hits(to_record_batch(texts), EMPTY_SCREEN, {5: 5})
    ),
    "terms": lambda texts: list(
        divergence._count_batch_terms(to_record_batch(texts), ["document"], None)
    ),
    "page": lambda texts: BlockRules().main_blocks(texts[0].as_py()),
    "features": lambda texts: NgramFeatureHasher().of(texts),
}


def peak_memory_mb() -> float:
    return (
        int(re.search(r"VmHWM:\s*(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def megabytes_needed(name: str) -> float:
    """Return the increase in peak RSS, in MB, from building and processing a 20 MB text."""
    baseline_mb = peak_memory_mb()
    WORKLOADS[name](pa.array([f"{prose(1, 35_000)} MIT License " * 100]))
    return peak_memory_mb() - baseline_mb


@pytest.mark.parametrize("name", WORKLOADS)
def test_20_mb_text_uses_under_200_mb_of_memory(name):
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert 20 < pool.apply(megabytes_needed, [name]) < 200


def test_results_are_independent_of_slice_size(monkeypatch):
    rng = random.Random(1)
    fragments = ["a", "a ", "B ", "é", "?!", " ", " " * 9, "\n", "longer-than-a-slice"]
    texts = pa.array(["".join(rng.choices(fragments, k=n % 30)) for n in range(120)])[
        1:
    ]

    def compute_results():
        slices = (*ppm._extract_ngrams(texts, 6), *unigram._iter_tokens(texts))
        return (
            Counter(
                pair for items, rows in slices for pair in zip(items.to_pylist(), rows)
            ),
            [
                fingerprint(text, size)
                for text in batches.to_utf8_bytes(texts)
                for size in (1, 3)
            ],
            [array.tolist() for array in NgramFeatureHasher(max_ngram=3).of(texts)],
        )

    expected = compute_results()
    for size in (1, 7, 100):
        monkeypatch.setattr(batches, "SLICE_BYTES", size)
        monkeypatch.setattr(ppm, "GRAMS_AT_ONCE", size)
        assert compute_results() == expected
