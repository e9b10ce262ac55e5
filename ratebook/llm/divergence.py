"""Audit how term distributions differ between the sources of a corpus.

Within a stratum, such as a language, each source has a smoothed distribution over the stratum's
vocabulary. Distributions are compared by triangular discrimination (Topsoe, 2000), the sum of
(p - q)^2 / (p + q) over all terms. Probabilities (`share`) are fixed-point integers scaled by 1e9,
so sums are exact and independent of aggregation order.

Smoothing makes every distribution dense, but all terms absent from a source have the same
probability, its baseline. A divergence is therefore the divergence between the two baselines, plus
a correction for each source's terms against the other's baseline, plus a correction for shared
terms. Only the last part needs the terms of both sources. It is a sparse matrix product, computed
row by row following Gustavson (1978): each source looks up its terms in an inverted index of its
peers and scatter-adds the results into a dense accumulator. Pairs of postings are never emitted.

The product is partitioned into tiles, each covering two source blocks and one vocabulary shard.
Tiles are bounded in both sources and postings, so large sources are distributed across many tasks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    split_batch_by_weight,
    hash_words,
    map_batches,
    concat_ranges,
    iter_word_slices,
)
from ratebook.llm.corpus import sanitize_text
from ratebook.llm.expressions import integer_divide
from ratebook.llm.frequencies import COUNTS_PER_BATCH
from ratebook.llm.screen import Screen
from ratebook.operators.joins import salted_join, skew_join
from ratebook.session import get_shuffle_partitions
from ratebook.storage.scratch import materialize

# Small enough that the square of a scaled probability fits in a 64-bit integer.
FIXED_POINT_SCALE = 1_000_000_000

# Soft limit on text per batch: the document that crosses it is still included. Counting uses about
# six bytes of memory per input byte.
BYTES_PER_BATCH = 16 << 20

POSTINGS_PER_TILE = 1 << 19
BLOOM_BITS_PER_TERM = 32

# Lowercases A-Z and replaces non-alphabetic ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

_GROUP_COLUMNS = ["stratum", "source"]


@dataclass(frozen=True)
class SourceAudit:
    """Per-source term counts used by the divergence and distinctive term reports.

    `groups` has one row per `stratum` and `source`, with size statistics for both. `postings` has
    one row for each vocabulary `term` that a source uses.
    """

    groups: DataFrame
    postings: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        stratum: str = "lang",
        source: str = "source",
        min_documents: int = 10,
        smoothing: int = 2,
    ) -> "SourceAudit":
        """Count terms in all rows, grouped by the `stratum` and `source` columns.

        Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A stratum's
        vocabulary contains the terms found in at least `min_documents` of its rows, and `smoothing`
        is added to every count. Null texts, strata and sources are treated as empty strings. IDs
        are not read, so duplicate rows are all counted. A source without terms has a uniform
        distribution. Long texts are not truncated, other columns are ignored, and empty input gives
        empty reports.
        """
        if min_documents < 1 or smoothing < 1:
            raise ValueError("min_documents and smoothing must be positive")
        texts = docs.select(
            sanitize_text(stratum).alias("stratum"),
            sanitize_text(source).alias("source"),
            sanitize_text(),
        )
        vocabulary = materialize(
            _count_terms(texts, ["stratum"])
            .filter(F.col("documents") >= min_documents)
            .select("stratum", "term", F.col("count").alias("stratum_count"))
            .withColumn("term_number", F.monotonically_increasing_id())
        )
        # Most distinct terms are too rare for the vocabulary, so skip their per-source counts.
        bloom_filter = Screen.of(
            vocabulary.select("term"),
            "term",
            lambda chunk: hash_words(chunk["term"]),
            BLOOM_BITS_PER_TERM * vocabulary.count(),
        )
        counts = _count_terms(texts, _GROUP_COLUMNS, bloom_filter).drop("documents")
        postings = materialize(skew_join(counts, vocabulary, ["stratum", "term"]))

        stratum_stats = vocabulary.groupBy("stratum").agg(
            F.count("*").alias("vocabulary_size"),
            F.sum("stratum_count").alias("stratum_total"),
        )
        source_stats = postings.groupBy(*_GROUP_COLUMNS).agg(
            F.count("*").alias("n_terms"), F.sum("count").alias("total")
        )
        sources = (
            texts.select(*_GROUP_COLUMNS)
            .distinct()
            .join(source_stats, _GROUP_COLUMNS, "left")
        )
        groups = skew_join(sources, stratum_stats, ["stratum"], "left").fillna(0)
        return cls(materialize(groups), postings, smoothing)

    def divergences(self, block_sources: int = 256) -> DataFrame:
        """Return the `divergence` of each `source` from every other one (`peer`) in its `stratum`.

        Values range from 0 to about twice `FIXED_POINT_SCALE`, and are 0 for an empty vocabulary.
        `rank` starts at 1 for a source's most divergent peer, with ties broken by name.
        `block_sources` affects only speed and memory usage.
        """
        n_blocks = F.ceil(
            F.count("*").over(Window.partitionBy("stratum")) / block_sources
        )
        groups = self.groups.withColumn("block", F.pmod(F.xxhash64("source"), n_blocks))
        groups = materialize(
            skew_join(groups, self._tilings(groups), ["stratum", "block"])
        )

        n_shards = F.col("shards")
        common_cols = (*_GROUP_COLUMNS, "block", F.inline("tilings"), "vocabulary_size")
        # Replicate each source's baseline to every shard, including those where it has no terms.
        baselines = groups.select(
            *common_cols, self._share(F.lit(0), "total").alias("share")
        )
        baselines = baselines.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        postings = self._shares(groups).select(*common_cols, "share", "term_number")
        postings = postings.withColumn(
            "shard", F.pmod(F.xxhash64("term_number"), n_shards)
        )
        block_cols = ("block", "partner")
        pair_divergences = (
            baselines.unionByName(postings, allowMissingColumns=True)
            .withColumns({"low": F.least(*block_cols), "high": F.greatest(*block_cols)})
            .drop("partner", "shards")
            .groupBy("stratum", "low", "high", "shard")
            .applyInArrow(
                _compute_partial_divergences,
                "stratum string, source string, peer string, part bigint",
            )
            .groupBy(*_GROUP_COLUMNS, "peer")
            .agg(F.sum("part").alias("divergence"))
        )
        return pair_divergences.withColumn("rank", _rank("divergence", "peer"))

    def distinctive_terms(self, top: int = 10) -> DataFrame:
        """Return the `top` overrepresented terms of each `source` relative to its `stratum`.

        Terms are ranked from 1 by their `contribution` to the source-stratum divergence, with ties
        broken by term. `count`, `share` and `stratum_share` are included as supporting statistics.
        """
        source_prob = F.col("share")
        stratum_prob = F.col("stratum_share")
        return (
            self._shares(self.groups)
            .withColumn(
                "stratum_share", self._share(F.col("stratum_count"), "stratum_total")
            )
            .filter(source_prob > stratum_prob)
            .select(*_GROUP_COLUMNS, "term", "count", source_prob, stratum_prob)
            .withColumn(
                "contribution",
                integer_divide(
                    (source_prob - stratum_prob) * (source_prob - stratum_prob),
                    source_prob + stratum_prob,
                ),
            )
            .withColumn("rank", _rank("contribution", "term"))
            .filter(F.col("rank") <= top)
        )

    def _share(self, count: Column, total_col: str) -> Column:
        """Return the smoothed fixed-point probability, plus one so that it is never zero."""
        smoothed_total = F.col(total_col) + self.smoothing * F.col("vocabulary_size")
        scaled_count = (count + self.smoothing).cast(
            "decimal(20, 0)"
        ) * FIXED_POINT_SCALE
        return 1 + integer_divide(scaled_count, F.greatest(smoothed_total, F.lit(1)))

    def _shares(self, groups: DataFrame) -> DataFrame:
        """Join the postings with `groups` and add each term's probability as `share`."""
        key_counts = groups.select(*_GROUP_COLUMNS, F.col("n_terms").alias("count"))
        joined = salted_join(self.postings, groups, _GROUP_COLUMNS, "left", key_counts)
        return joined.withColumn("share", self._share(F.col("count"), "total"))

    def _tilings(self, groups: DataFrame) -> DataFrame:
        """Compute the number of `shards` for each pair of `block` and `partner` block.

        Tiles are small enough to use all partitions, but emit no more rows than they read.
        """
        postings_per_partition = math.ceil(
            self.postings.count() / get_shuffle_partitions(groups.sparkSession)
        )
        block_stats = groups.groupBy("stratum", "block").agg(
            F.count("*"), F.sum("n_terms")
        )
        blocks = block_stats.toDF("stratum", "block", "sources", "postings")
        partners = block_stats.toDF(
            "stratum", "partner", "partner_sources", "partner_postings"
        )
        n_pairs = F.col("sources") * F.col("partner_sources")
        tile_size = F.greatest(
            F.lit(min(postings_per_partition, POSTINGS_PER_TILE)), n_pairs
        )
        n_shards = (
            integer_divide(F.col("postings") + F.col("partner_postings"), tile_size) + 1
        )
        return (
            blocks.join(partners, "stratum")
            .groupBy("stratum", "block")
            .agg(
                F.collect_list(F.struct("partner", n_shards.alias("shards"))).alias(
                    "tilings"
                )
            )
        )


class _Block(NamedTuple):
    """A block of sources and their postings in one shard, grouped by source."""

    sources: pa.Array
    baselines: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, block_id: int) -> "_Block":
        rows = tile.filter(pc.equal(tile["block"], block_id))
        baseline_rows = rows.filter(rows["term_number"].is_null())
        postings = rows.filter(rows["term_number"].is_valid())
        sources = baseline_rows["source"].combine_chunks()
        source_ids = pc.index_in(postings["source"], sources).to_numpy()
        order = np.argsort(source_ids, kind="stable")
        terms, probs = (
            postings[name].to_numpy()[order] for name in ("term_number", "share")
        )
        return cls(
            sources, baseline_rows["share"].to_numpy(), source_ids[order], terms, probs
        )

    def rows(self) -> Iterator[slice]:
        """Return each source's slice of the posting arrays."""
        offsets = np.searchsorted(self.owners, np.arange(len(self.sources) + 1))
        return (slice(*bounds) for bounds in pairwise(offsets))

    def against_baselines(self, peers: "_Block") -> np.ndarray:
        """Compute each source's correction to the baseline divergence, assuming no shared terms."""
        corrections = []
        for baseline, row in zip(self.baselines, self.rows()):
            # Terms with equal counts have equal probabilities, so there are few distinct values.
            probs, n_terms = np.unique(self.shares[row], return_counts=True)
            deltas = _term_divergence(
                probs[:, None], peers.baselines
            ) - _term_divergence(baseline, peers.baselines)
            corrections.append(n_terms @ deltas)
        return np.array(corrections)

    def scattered_through(self, peers: "_Block") -> np.ndarray:
        """Compute the divergence correction for the terms shared by each source and peer."""
        term_order = np.argsort(peers.terms, kind="stable")
        index_terms = peers.terms[term_order]
        index_peer_ids = peers.owners[term_order]
        index_probs = peers.shares[term_order]
        starts = np.searchsorted(index_terms, self.terms)
        lengths = np.searchsorted(index_terms, self.terms, side="right") - starts

        accumulators = np.zeros((len(self.sources), len(peers.sources)), np.int64)
        for accumulator, p_baseline, row in zip(
            accumulators, self.baselines, self.rows()
        ):
            matches = concat_ranges(starts[row], lengths[row])
            peer_ids = index_peer_ids[matches]
            q = index_probs[matches]
            p = np.repeat(self.shares[row], lengths[row])
            q_baseline = peers.baselines[peer_ids]
            already_counted = (
                _term_divergence(p, q_baseline)
                + _term_divergence(p_baseline, q)
                - _term_divergence(p_baseline, q_baseline)
            )
            np.add.at(accumulator, peer_ids, _term_divergence(p, q) - already_counted)
        return accumulators


def _term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return a term's contribution to the triangular discrimination."""
    return (p - q) ** 2 // (p + q)


def _compute_partial_divergences(
    key: tuple[pa.Scalar, ...], tile: pa.Table
) -> pa.Table:
    """Compute one shard's partial divergences between two blocks, in both directions."""
    stratum, low, high, shard = (value.as_py() for value in key)
    block = _Block.of(tile, low)
    peers = _Block.of(tile, high)
    partials = block.scattered_through(peers)
    partials += block.against_baselines(peers) + peers.against_baselines(block).T
    if shard == 0:
        partials += tile["vocabulary_size"][0].as_py() * _term_divergence(
            block.baselines[:, None], peers.baselines
        )
    pair_mask = np.ones(partials.shape, bool)
    left, right = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
    source_names = [block.sources.take(left), peers.sources.take(right)]
    return pa.table(
        {
            "stratum": pa.repeat(pa.scalar(stratum), 2 * len(left)),
            "source": pa.concat_arrays(source_names),
            "peer": pa.concat_arrays(source_names[::-1]),
            "part": np.tile(partials[left, right], 2),
        }
    )


def _count_terms(
    texts: DataFrame, keys: Sequence[str], bloom_filter: Screen | None = None
) -> DataFrame:
    """Compute term frequency (`count`) and document frequency (`documents`) by `keys` and `term`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            byte_lengths = pc.binary_length(batch["text"]).to_numpy()
            for chunk in split_batch_by_weight(batch, byte_lengths, BYTES_PER_BATCH):
                yield from _count_batch_terms(chunk, keys, bloom_filter)

    key_schema = ", ".join(f"{name} string" for name in (*keys, "term"))
    return (
        map_batches(
            texts.select(*keys, "text"),
            count_partition,
            f"{key_schema}, count bigint, documents bigint",
        )
        .groupBy(*keys, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _count_batch_terms(
    batch: pa.RecordBatch, keys: Sequence[str], bloom_filter: Screen | None
) -> Iterator[list]:
    """Count the terms in a batch by encoding each occurrence as an integer and sorting."""
    key_codes = np.column_stack(
        [batch[key].dictionary_encode().indices for key in keys]
    )
    group_ids = (
        np.unique(key_codes, axis=0, return_inverse=True)[1].ravel().astype(np.int32)
    )
    group_order = np.argsort(group_ids)
    terms, occurrences = _sorted_occurrences(
        batch["text"], np.argsort(group_order).astype(np.int32)
    )
    doc_ranks, term_ids = occurrences.T
    is_run_start = np.ones((2, len(term_ids)), bool)
    is_run_start[:, 1:] = [
        np.diff(values) != 0
        for values in (group_ids[group_order][doc_ranks], doc_ranks)
    ]
    is_run_start[:, 1:] |= term_ids[1:] != term_ids[:-1]
    group_starts, doc_starts = map(np.flatnonzero, is_run_start)
    term_counts = np.diff(group_starts, append=len(term_ids))
    doc_counts = np.diff(
        np.flatnonzero(is_run_start[0, doc_starts]), append=len(doc_starts)
    )

    term_mask = (
        bloom_filter.passes(hash_words(terms))
        if bloom_filter
        else np.ones(len(terms), bool)
    )
    selected = np.flatnonzero(term_mask[term_ids[group_starts]])
    for start in range(0, len(selected), COUNTS_PER_BATCH):
        indices = selected[start : start + COUNTS_PER_BATCH]
        key_values = batch.select(keys).take(
            group_order[doc_ranks[group_starts[indices]]]
        )
        yield [
            *key_values.columns,
            terms.take(term_ids[group_starts[indices]]),
            term_counts[indices],
            doc_counts[indices],
        ]


def _sorted_occurrences(
    texts: pa.Array, doc_ranks: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and their sorted occurrences as (document rank, term ID) pairs."""
    slices = (
        (words, doc_ranks[rows])
        for words, rows, *_ in iter_word_slices(texts, _TERM_TRANSLATION_TABLE)
    )
    word_chunks, rank_chunks = zip(*slices)
    encoded = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
    occurrences = np.stack(
        [np.concatenate(rank_chunks), encoded.indices], axis=1, dtype="<i4"
    )
    # Viewed as little-endian int64 values, the pairs sort by term ID and then by document rank.
    occurrences.view("<i8").ravel().sort()
    return encoded.dictionary, occurrences


def _rank(score_col: str, tiebreak_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc(score_col), tiebreak_col)
    )
