"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each benchmark item
is split into overlapping windows, each represented by its set of shingles. A window matches a
document span of the same length if the span contains a given fraction of those shingles.

A matching span must contain at least one of the window's rarest shingles (its prefix), so only
prefixes are joined with the corpus. Length and position filters prune most candidates. The rest are
verified against their words, once per distinct passage regardless of how often it occurs. Before
the join, each task uses a fixed-size Bloom filter to drop shingles that are not in the benchmark,
so most of the corpus is never shuffled.

Benchmark items often start with the same instruction. To limit join fan-out, each window refers to
a hash of its set of items, and each document is joined with each distinct item set only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    to_list_array,
    chunks,
    hash_ngrams,
    hash_words,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_word_slices,
)
from ratebook.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    sanitize_text,
    exclude_documents,
)
from ratebook.llm.expressions import index_range, let
from ratebook.llm.screen import MAX_BLOOM_BITS, Screen
from ratebook.operators.joins import salted_join, skew_join, union_all
from ratebook.storage.scratch import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

BLOOM_BITS_PER_WORD = 1024

# A shingle, its context and its offset in that context determine which windows it can match.
_PASSAGE_COLUMNS = ("shingle", "context", "offset")


class _SearchResult(NamedTuple):
    """Word counts per row, matched spans with their item set hash (`owners`), and set members."""

    sizes: DataFrame
    stretches: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class Decontaminator:
    """Finds text from `benchmark`, a DataFrame of `item_id` and `text`, in a corpus.

    An item shorter than `window_words` forms a single window, and one shorter than `shingle_words`
    forms a single shingle. Items without words and duplicate items have no effect. An item with a
    null ID still produces hits but is omitted from `item_ids`. If `verbatim` is set, a span must
    also match the window word for word.
    """

    benchmark: DataFrame
    window_words: int = 10
    shingle_words: int = 5
    containment: float = 0.8
    verbatim: bool = False

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "expected 1 <= shingle_words <= window_words and 0 < containment <= 1"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `hit_words` (zero-based positions) and `item_ids` per row.

        Both arrays are sorted. Null and empty texts have no words, and long texts are read in
        overlapping slices. Duplicate rows are preserved, and empty input gives an empty result.
        """
        result = self._search(docs)
        spans = materialize(result.stretches.drop("containment"))
        hits = spans.select("document", F.struct("start", "length").alias("stretch"))
        doc_item_sets = spans.select("document", "owners").distinct()
        members = materialize(result.members)
        counts = spans.groupBy("owners").count()
        items = salted_join(doc_item_sets, members, ["owners"], key_counts=counts).drop(
            "owners"
        )
        doc_matches = (
            union_all([hits, items])
            .groupBy("document")
            .agg(
                F.collect_set("stretch").alias("stretches"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        positions = F.transform(
            "stretches",
            lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
        )
        hit_words = F.array_distinct(F.flatten(positions))
        return result.sizes.join(doc_matches, "document", "left").select(
            "document.doc_id",
            "n_words",
            F.sort_array(F.coalesce(hit_words, F.array())).alias("hit_words"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return each match's `doc_id`, word span (`start`, `length`), `item_id` and `containment`."""
        result = self._search(docs)
        return (
            skew_join(result.stretches, result.members, ["owners"])
            .groupBy("document.doc_id", "start", "length", "item_id")
            .agg(F.max("containment").alias("containment"))
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that match no benchmark window, preserving all columns."""
        contaminated = self._search(docs).stretches.select("document").distinct()
        return exclude_documents(docs, materialize(contaminated))

    def _search(self, docs: DataFrame) -> _SearchResult:
        item_windows = materialize(self._windows().distinct())
        # Two XOR-aggregated hashes give each item set a 128-bit ID without collecting the set.
        set_hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), "item_id")).alias(seed)
            for seed in ("a", "b")
        )
        by_window = item_windows.groupBy("window", "window_size", "shingle_size")
        windows = materialize(by_window.agg(F.struct(*set_hashes).alias("owners")))
        members = skew_join(
            item_windows, windows.select("window", "owners"), ["window"]
        )
        scanned = materialize(self._scan(docs, windows))
        shingle_hits = scanned.filter(F.col("shingle").isNotNull()).drop("n_words")
        prefixes = materialize(self._prefixes(windows, shingle_hits))
        min_overlap = F.col("needed")
        candidates = (
            salted_join(
                shingle_hits.select(*_PASSAGE_COLUMNS, "nearby"), prefixes, ["shingle"]
            )
            .withColumn("context_size", F.size(F.split("context", " ")))
            # Length and position filters: the passage must fit `min_overlap` shingles, and that
            # many Bloom filter hits must be close enough to share a span with this shingle.
            .filter(F.col("context_size") - F.col("shingle_size") + 1 >= min_overlap)
            .filter(F.col("nearby") >= min_overlap)
            .distinct()
        )
        verified = materialize(self._verified(candidates))
        start = (F.col("context_start") + F.col("start")).alias("start")
        spans = salted_join(shingle_hits, verified, _PASSAGE_COLUMNS).select(
            "document", "owners", start, "length", "containment"
        )
        word_counts = scanned.filter(F.col("shingle").isNull()).select(
            "document", "n_words"
        )
        return _SearchResult(
            word_counts, spans, members.select("owners", "item_id").distinct()
        )

    def _windows(self) -> DataFrame:
        """Return each `item_id` and `window`, with `window_size` and `shingle_size` in words."""
        id_type = self.benchmark.select("item_id").schema[0].dataType.simpleString()

        def tokenize(chunk: pa.RecordBatch) -> list:
            words, rows = split_words(chunk["text"], _WORD_TRANSLATION_TABLE)
            return [
                chunk["item_id"],
                to_list_array(words, np.bincount(rows, minlength=len(chunk))),
            ]

        texts = self.benchmark.select("item_id", sanitize_text())
        items = map_chunks(texts, tokenize, f"item_id {id_type}, words array<string>")
        window_size = F.least(F.size("words"), F.lit(self.window_words))
        return items.filter(F.size("words") > 0).select(
            "item_id",
            F.explode(_build_shingles(F.col("words"), window_size)).alias("window"),
            window_size.alias("window_size"),
            F.least(window_size, F.lit(self.shingle_words)).alias("shingle_size"),
        )

    def _scan(self, docs: DataFrame, windows: DataFrame) -> DataFrame:
        """Return one row per Bloom filter hit, plus one row per document with a null `shingle`.

        Each hit includes its `context` (the words from `context_start` that a span containing it
        could cover), its `offset` in that context, and the number of hits there (`nearby`).
        """
        size_stats = windows.groupBy("shingle_size").agg(
            F.max("window_size"), F.sum("window_size")
        )
        size_stats = size_stats.collect()
        context_radii = {
            size: max_window_size - size for size, max_window_size, _ in size_stats
        }
        n_bits = min(
            BLOOM_BITS_PER_WORD * sum(n_words for *_, n_words in size_stats),
            MAX_BLOOM_BITS,
        )
        bloom_filter = Screen.of(
            windows.select("window", "shingle_size"), "window", _hash_shingles, n_bits
        )
        schema = (
            f"{DOCUMENT_KEY_SCHEMA}, n_words bigint, offset int, shingle string, nearby int,"
            " context_start int, context string"
        )

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for chunk in chunks(batches):
                yield from _find_shingle_hits(chunk, bloom_filter, context_radii)

        return map_batches(
            docs.select(document_key(), sanitize_text()), scan_partition, schema
        )

    def _prefixes(self, windows: DataFrame, shingle_hits: DataFrame) -> DataFrame:
        """Return each window's prefix: its `n_shingles - needed + 1` rarest shingles in the corpus."""
        shingles = _build_shingles(F.split("window", " "), F.col("shingle_size"))
        # The epsilon stops floating-point error from rounding a product like 0.8 * 35 up too far.
        min_overlap = F.greatest(
            F.ceil(F.size("shingles") * self.containment - 1e-9), F.lit(1)
        )
        by_frequency = Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle"
        )
        return (
            windows.withColumn("shingles", shingles)
            .withColumns({"n_shingles": F.size("shingles"), "needed": min_overlap})
            .withColumn("shingle", F.explode("shingles"))
            .join(shingle_hits.groupBy("shingle").count(), "shingle", "left")
            .withColumn("rarer", F.row_number().over(by_frequency) - 1)
            .filter(F.col("n_shingles") - F.col("rarer") >= F.col("needed"))
            .filter(F.col("count").isNotNull())
            .select("shingle", *windows.columns, "n_shingles", "needed")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the spans that cover a passage's shingle and meet the containment threshold."""
        offset, window_size, shingle_size = map(
            F.col, ("offset", "window_size", "shingle_size")
        )
        min_start = F.greatest(offset - window_size + shingle_size, F.lit(0))
        max_start = F.least(
            offset, F.greatest(F.col("context_size") - window_size, F.lit(0))
        )
        words = F.slice(F.split("context", " "), F.col("start") + 1, window_size)
        window_shingles = _build_shingles(F.split("window", " "), shingle_size)
        overlap = F.size(
            F.array_intersect(
                _build_shingles(F.col("words"), shingle_size), window_shingles
            )
        )
        spans = candidates.withColumn(
            "start", F.explode(F.sequence(min_start, max_start))
        )
        spans = spans.withColumn("words", words)
        if self.verbatim:
            spans = spans.filter(F.concat_ws(" ", "words") == F.col("window"))
        return spans.filter(overlap >= F.col("needed")).select(
            *_PASSAGE_COLUMNS,
            "owners",
            "start",
            F.size("words").alias("length"),
            (overlap / F.col("n_shingles")).alias("containment"),
        )


def _build_shingles(words: Column, size: Column) -> Column:
    """Return the distinct n-grams of `size` words as space-separated strings."""

    def build_ngrams(tokens: Column) -> Column:
        starts = index_range(F.size(tokens) - size + 1)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(tokens, start + 1, size))
        )

    return F.array_distinct(let(words, build_ngrams))


def _hash_shingles(windows: pa.RecordBatch) -> np.ndarray:
    """Hash every shingle in a batch of windows."""
    words, rows = split_words(windows["window"])
    word_hashes = hash_words(words)
    shingle_sizes = windows["shingle_size"].to_numpy()
    hash_arrays = []
    for size in np.unique(shingle_sizes).tolist():
        starts, shingle_hashes = hash_ngrams(word_hashes, rows, size)
        hash_arrays.append(shingle_hashes[shingle_sizes[rows[starts]] == size])
    return np.concatenate(hash_arrays)


def _join_word_ranges(
    words: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    lengths = stops - starts
    return pc.binary_join(
        to_list_array(words.take(concat_ranges(starts, lengths)), lengths), " "
    )


def _find_shingle_hits(
    chunk: pa.RecordBatch, bloom_filter: Screen, context_radii: dict[int, int]
) -> Iterator[list]:
    """Yield `_scan` output. Each shingle comes from the slice with `margin` words on either side."""
    margin = max((size + radius for size, radius in context_radii.items()), default=0)
    n_words = np.zeros(len(chunk), np.int64)
    for words, rows, n_overlap, is_last in iter_word_slices(
        chunk["text"], _WORD_TRANSLATION_TABLE, 2 * margin
    ):
        word_hashes = hash_words(words)
        row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
        n_words += np.bincount(rows[n_overlap:], minlength=len(chunk))
        for size, radius in context_radii.items():
            candidates, shingle_hashes = hash_ngrams(word_hashes, rows, size)
            candidates = candidates[bloom_filter.passes(shingle_hashes)]
            emit_bounds = n_overlap - margin, (
                len(words) if is_last else len(words) - margin
            )
            starts = candidates[slice(*np.searchsorted(candidates, emit_bounds))]
            hit_rows = rows[starts]
            low = np.maximum(starts - radius, row_offsets[hit_rows])
            high = np.minimum(starts + radius, row_offsets[hit_rows + 1] - size)
            yield [
                chunk["document"].take(hit_rows),
                pa.nulls(len(hit_rows)),
                starts - low,
                _join_word_ranges(words, starts, starts + size),
                np.searchsorted(candidates, high, side="right")
                - np.searchsorted(candidates, low),
                n_words[hit_rows] - (row_offsets[hit_rows + 1] - low),
                _join_word_ranges(words, low, high + size),
            ]
    yield [chunk["document"], n_words, *[pa.nulls(len(chunk))] * 5]
