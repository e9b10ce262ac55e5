"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d byte positions. An
inverted index from (position, byte) to fingerprints counts the matching bytes for each pair.
Candidate pairs that reach this threshold are then verified by Hamming distance.

There are only 2,048 posting lists, so a global index would pair each fingerprint with a constant
fraction of all others. The index is therefore sharded. At least half of a near-duplicate pair's
matching bytes fall in the same half of the fingerprint, so each fingerprint is assigned to one
shard per combination of that many bytes within a half, and each shard indexes the remaining
positions. Oversized shards are split into blocks, and each pair of blocks forms a tile, so no task
compares more than two blocks at a time and no pair is missed.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    to_utf8_bytes,
    split_batch_by_weight,
    map_batches,
    map_chunks,
    concat_ranges,
    iter_slice_bounds,
)
from ratebook.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    unique_column_name,
    sanitize_text,
    exclude_documents,
)
from ratebook.operators.graph import connected_components
from ratebook.operators.joins import salted_join, skew_join
from ratebook.storage.scratch import materialize

FINGERPRINT_BYTES = 8
HASH_SEED = 42

# Limit the size of each task's intermediate arrays.
SHINGLES_PER_BATCH = 1 << 15
MAX_PAIRS_PER_BATCH = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 384,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (as a signed integer) and `component_id` for each row.

    Rows are connected if the Hamming distance between their fingerprints is at most `max_distance`.
    `component_id` is the minimum id in the row's connected component, and is null only if all ids
    in that component are null. Texts with no words have a zero fingerprint and so form one group.
    Duplicate rows are preserved, long texts are processed in overlapping slices, and empty input
    gives an empty result. `block_size` affects only speed and memory usage.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, block_size)
    return groups.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 384,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum id.

    Ties between different texts with that id are broken by text hash. All columns are preserved,
    and few of the retained texts are shuffled.
    """
    key_col = unique_column_name(docs, "document")
    grouped = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance, block_size)
    )
    has_min_id = F.col("document.doc_id").eqNullSafe(F.col("component_id"))
    tied_groups = materialize(
        grouped.filter(has_min_id)
        .groupBy("group")
        .agg(F.min("document").alias("keeper"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    duplicate_keys = grouped.filter(~has_min_id).select("document")
    if tied_groups.isEmpty():
        return exclude_documents(docs, duplicate_keys)
    # When several rows share the minimum id, the canonical row may have exact duplicates. Exclude
    # all tied rows, then add one back per group.
    tied_keys = skew_join(grouped.filter(has_min_id), tied_groups, ["group"]).select(
        "document"
    )
    canonical_keys = tied_groups.select(F.col("keeper").alias(key_col))
    canonical = docs.withColumn(key_col, document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    remaining = exclude_documents(docs, duplicate_keys.union(tied_keys))
    return remaining.union(canonical.dropDuplicates([key_col]).drop(key_col))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are space-joined and
    weighted by frequency. A text with fewer than `shingle_words` words forms a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        n_shingles += len(hashes)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Build (`source`, `target`) edges connecting distinct fingerprints into near-duplicate groups.

    Each tile reduces its matching pairs to a spanning forest, so a dense group of near-duplicates
    yields roughly one edge per member.
    """
    min_matches = FINGERPRINT_BYTES - max_distance
    shard_bytes = math.ceil(min_matches / 2)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            for tiles in split_batch_by_weight(
                batch, sizes**2 // 2, MAX_PAIRS_PER_BATCH
            ):
                members = tiles["members"].flatten().to_numpy()
                left, right, match_counts = _count_shared_bytes(tiles)
                is_candidate = match_counts + shard_bytes >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                distance = np.bitwise_count(
                    (members[left] ^ members[right]).view(np.uint64)
                )
                is_match = distance <= max_distance
                roots = members[
                    _find_component_roots(len(members), left[is_match], right[is_match])
                ]
                yield [members[roots != members], roots[roots != members]]

    tiles = _build_tiles(fingerprints, shard_bytes, block_size)
    return map_batches(tiles, generate_edges, "source bigint, target bigint")


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield an iterable of word shingles for each slice of the text."""
    words, n_words = [], 0
    for start, stop in iter_slice_bounds(text, _WHITE_SPACE):
        new_words = text[start:stop].lower().split()
        words, n_words = words[
            max(len(words) - size + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < n_words < size:
        yield [b" ".join(words)]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return `document`, `fingerprint`, `component_id` and a non-null `group` for each row."""
    if not 0 <= max_distance <= FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BYTES - 2}")
    if shingle_words < 1 or block_size < 1:
        raise ValueError("shingle_words and block_size must be positive")

    def hash_chunk(chunk: pa.RecordBatch) -> list:
        texts = to_utf8_bytes(chunk["text"])
        return [chunk["document"], [fingerprint(text, shingle_words) for text in texts]]

    texts = docs.select(document_key(), sanitize_text())
    hashed = materialize(
        map_chunks(texts, hash_chunk, f"{DOCUMENT_KEY_SCHEMA}, fingerprint bigint")
    )
    min_id = F.min("document.doc_id").alias("first")
    row_count = F.count("*").alias("count")
    fingerprint_counts = materialize(
        hashed.groupBy("fingerprint").agg(min_id, row_count)
    )
    distinct_fingerprints = fingerprint_counts.drop("count")
    edges = materialize(
        build_fingerprint_edges(distinct_fingerprints, max_distance, block_size)
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    component_ids = component_members.groupBy("component").agg(
        F.min("first").alias("smallest")
    )
    component_labels = skew_join(
        component_members.drop("first"), component_ids, ["component"]
    )
    labels = distinct_fingerprints.join(component_labels, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("group"),
        F.coalesce("smallest", "first").alias("component_id"),
    )
    return salted_join(
        hashed, labels, ["fingerprint"], "left", key_counts=fingerprint_counts
    )


def _build_tiles(
    fingerprints: DataFrame, shard_bytes: int, block_size: int
) -> DataFrame:
    """Group fingerprints into tiles, returning the `members` and a `mask` of their shared bytes."""
    half = FINGERPRINT_BYTES // 2
    masks = [
        int.from_bytes(
            bytes(255 * (i in indices) for i in range(2 * half)), "little", signed=True
        )
        for start in (0, half)
        for indices in combinations(range(start, start + half), shard_bytes)
    ]
    shard_cols = ["mask", "shared"]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    ).withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    oversized_shards = materialize(
        entries.groupBy(*shard_cols)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter(F.col("blocks") > 2)
    )
    # All other shards default to two blocks, which form a single tile.
    n_blocks = F.coalesce("blocks", F.lit(2))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    paired_block = F.pmod(block + F.col("step"), n_blocks)
    return (
        entries.join(oversized_shards, shard_cols, "left")
        .withColumn("step", F.explode(F.sequence(F.lit(1), n_blocks - 1)))
        .groupBy(
            *shard_cols, F.least(block, paired_block), F.greatest(block, paired_block)
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("mask", "members")
    )


def _count_shared_bytes(
    tiles: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member index pairs that co-occur in a tile's posting lists, with their counts."""
    members = tiles["members"].flatten().to_numpy()
    tile = pc.list_parent_indices(tiles["members"]).to_numpy()
    values = members.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    mask_bytes = (
        tiles["mask"].to_numpy()[tile].view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    )
    member, position = np.nonzero(mask_bytes == 0)
    posting_keys = (tile[member] * FINGERPRINT_BYTES + position) * 256 + values[
        member, position
    ]
    sort_order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[sort_order]
    member = member[sort_order]
    next_idx = np.arange(1, len(posting_keys) + 1)
    n_pairs = np.searchsorted(posting_keys, posting_keys, side="right") - next_idx
    pair_keys = (
        np.repeat(member, n_pairs) * len(members)
        + member[concat_ranges(next_idx, n_pairs)]
    )
    unique_pairs, match_counts = np.unique(pair_keys, return_counts=True)
    return *np.divmod(unique_pairs, len(members)), match_counts


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root
