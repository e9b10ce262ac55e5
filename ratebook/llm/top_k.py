"""Exact top-k maximum inner product search using the three-phase uniform threshold (TPUT) algorithm.

Vector dimensions are assigned round-robin to a few lists, so a score is the sum of one partial
score per list. TPUT (Cao and Wang, 2004) finds the top sums without gathering all partial scores:

1. Each list nominates its top candidates for a query. The k-th best score among them is the
   cutoff, a lower bound on the scores of the true top k.
2. A candidate that reaches the cutoff scores at least cutoff / lists in some list. That value is
   sent to all lists as their threshold. They return every entry that meets it, pruning those whose
   remaining partial scores cannot reach the cutoff. The remaining scores are bounded using the
   vector norms and the candidate's distance to the centroid of a large near-duplicate cluster.
3. The missing partial scores of those candidates are looked up, and the totals are ranked.

Partial scores can be negative, so a partial sum is not a lower bound. The phase 1 nominees are
therefore scored in full. The resulting cutoff is close to the final one and is not refined.

Queries and candidates are packed into blocks of bounded size. A task holds one list of a query
block and of a candidate block at a time, and emits only the entries needed by the current phase.
Cutoffs are shuffled to those tasks because the number of queries is unbounded.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import map_batches, iter_key_runs
from ratebook.operators.joins import union_all
from ratebook.session import get_shuffle_partitions
from ratebook.storage.scratch import materialize

# Limits on the vector components per block and the scores a task holds in memory at once.
MAX_VALUES_PER_BLOCK = 1 << 20
MAX_SCORES_PER_BATCH = 1 << 21

# Minimum vectors per block when shrinking blocks to use all partitions.
MIN_BLOCK_VECTORS = 1024

# If the product of two norms is below this, the full and partial scores fit in a 64-bit integer.
MAX_SCORE = 2.0**62

MAX_LISTS = 62

# Sample size for detecting large near-duplicate clusters (only used to tighten a pruning bound),
# and the maximum distance between near-duplicates as a fraction of one vector's norm.
CENTRE_SAMPLE, NEAR = 128, 0.25

# A vector's number encodes its position: divmod(number, block count) is (row index, block).
_PAIR_COLUMNS = ("query", "query_id", "candidate", "vec_id")
_ENTRY_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*_PAIR_COLUMNS, "list", "score")
)

# Sort order of the row types within a tile.
_QUERY_BLOCK, _CANDIDATE_BLOCK, _REQUESTS = _TURNS = range(3)

_EXCLUDED_SCORE = np.iinfo(np.int64).min


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each row's `vec_id` and an integer `vector`, computed as floor(`embedding` * `scale`).

    Rows whose embedding is null or contains a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale)).alias("vector")
    return embeddings.filter(is_finite).select("vec_id", vector)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    lists: int = 2,
    nominees: int = 128,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need the columns `vec_id` and `vector` (an integer array); others are ignored. A
    query never matches its own id. Ties are broken by the smaller id, and a query with fewer than
    `k` candidates gets all of them. Rows with a null id or vector are dropped, as are duplicates.
    Distinct vectors that share an id are treated as separate queries or candidates. Missing and
    null components count as zero, so an empty vector scores 0. The result is empty if either input
    is empty. Raises ValueError if scores could overflow 64 bits.

    `lists` and the number of `nominees` per query only affect performance.
    """
    if k < 1 or not 1 <= lists <= MAX_LISTS:
        raise ValueError(f"expected k >= 1 and 1 <= lists <= {MAX_LISTS}")
    # Among identical vectors only the k smallest ids can rank. Keep one extra for a self-match.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    pruned_candidates = (
        _select_valid_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    grid = _Grid.of(
        _select_valid_vectors(queries), pruned_candidates.drop("copy"), lists
    )

    nominated_entries = grid.nominate(k, max(nominees, k * lists))
    kth_entry = F.max(F.struct("rank", "score", "vec_id")).alias("last")
    cutoffs = (
        _select_top_entries(grid.resolve(nominated_entries), k)
        .groupBy("query")
        .agg(kth_entry)
    )
    qualifying_entries = grid.collect(
        cutoffs.select("query", "last.score", "last.vec_id")
    )
    return _select_top_entries(grid.resolve(qualifying_entries), k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _Block(NamedTuple):
    """One list's components (`values`) for a block of vectors, sorted by id.

    The pruning fields describe the residual, i.e. the components in all other lists. `rest` is its
    norm. For queries, `products` holds its dot products with the centroids. For candidates,
    `nearest` is the index of its nearest centroid and `offset` is the distance to that centroid.
    """

    numbers: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    rest: np.ndarray
    products: np.ndarray = np.empty(0)
    nearest: np.ndarray = np.empty(0)
    offset: np.ndarray = np.empty(0)


# Yields (indices into the query block, indices into the candidate block, partial scores).
_TileHandler = Callable[..., Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class _Grid:
    """Materialized blocks of both inputs. A tile is a (query block, candidate block, list) triple."""

    queries: DataFrame
    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    lists: int

    @classmethod
    def of(cls, queries: DataFrame, candidates: DataFrame, lists: int) -> "_Grid":
        is_query = F.col("is_query")
        vectors = materialize(
            queries.withColumn("is_query", F.lit(True)).unionByName(
                candidates.withColumn("is_query", F.lit(False))
            )
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        agg_exprs = F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        stats_by_side = {
            side: stats
            for side, *stats in vectors.groupBy(is_query).agg(*agg_exprs).collect()
        }
        counts, max_sizes, max_squared_norms = zip(
            *(stats_by_side.get(side, (0, 0, 0)) for side in (True, False))
        )
        if math.prod(max(value, 1) for value in max_squared_norms) >= MAX_SCORE**2:
            raise ValueError(
                "scores might not fit 64 bits; quantise with a smaller scale"
            )

        (n_queries, n_candidates), dimensions = counts, max(*max_sizes, lists)
        vectors_per_block = max(MAX_VALUES_PER_BLOCK // dimensions, 1)
        query_blocks = max(math.ceil(n_queries / vectors_per_block), 1)
        blocks_for_parallelism = get_shuffle_partitions(vectors.sparkSession) // (
            lists * query_blocks
        )
        blocks_for_parallelism = min(
            blocks_for_parallelism, n_candidates // MIN_BLOCK_VECTORS
        )
        candidate_blocks = max(
            math.ceil(n_candidates / vectors_per_block), blocks_for_parallelism, 1
        )

        centroids = _estimate_centroids(vectors.filter(~is_query), dimensions)
        n_blocks = F.when(is_query, query_blocks).otherwise(candidate_blocks)
        serialized_blocks = materialize(
            vectors.withColumns(
                {"blocks": n_blocks, "block": F.pmod(F.xxhash64("*"), n_blocks)}
            )
            .groupBy(is_query, "block")
            .applyInArrow(
                lambda block: _serialize_block(block, centroids, lists),
                "is_query boolean, block bigint, list bigint, packed binary",
            )
        )
        sides = (
            serialized_blocks.filter(side).drop("is_query")
            for side in (is_query, ~is_query)
        )
        return cls(*sides, query_blocks, candidate_blocks, lists)

    def nominate(self, k: int, nominees: int) -> DataFrame:
        """Phase 1: return about `nominees` top entries per query across all lists.

        Each list has its own quota, so near-duplicates dominating one cannot displace the others.
        """
        nominees_per_list = math.ceil(nominees / self.lists)
        depth = max(k, math.ceil(nominees_per_list / self.candidate_blocks))
        return _select_top_entries(
            self._run(partial(_scan_top_entries, depth=depth)),
            nominees_per_list,
            "list",
        ).drop("rank")

    def collect(self, cutoffs: DataFrame) -> DataFrame:
        """Phase 2: return the entries that meet the per-list threshold for their query's cutoff."""
        requests = (
            cutoffs.withColumn("query_block", F.col("query") % self.query_blocks)
            .withColumn("candidate_block", _explode_range(self.candidate_blocks))
            .withColumn("list", _explode_range(self.lists))
        )
        return self._run(partial(_scan_above_threshold, lists=self.lists), requests)

    def resolve(self, entries: DataFrame) -> DataFrame:
        """Compute the full `score` of every pair that has an entry in at least one list."""
        list_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.col("list").cast("int")
        )
        known_scores = materialize(
            entries.groupBy(*_PAIR_COLUMNS).agg(
                F.sum("score").alias("score"), F.sum(list_bit).alias("seen")
            )
        )
        requests = (
            known_scores.withColumn("list", _explode_range(self.lists))
            .filter(F.col("seen").bitwiseAND(list_bit) == 0)
            .select("query", "candidate", "list")
            .withColumn("query_block", F.col("query") % self.query_blocks)
            .withColumn("candidate_block", F.col("candidate") % self.candidate_blocks)
        )
        partial_scores = known_scores.drop("seen").unionByName(
            self._run(_lookup_partial_scores, requests).drop("list")
        )
        return partial_scores.groupBy(*_PAIR_COLUMNS).agg(F.sum("score").alias("score"))

    def _run(self, work: _TileHandler, requests: DataFrame | None = None) -> DataFrame:
        """Apply `work` to each tile, or each batch of a tile's `requests`, and return its entries."""
        tile_inputs = [
            self.queries.withColumnRenamed("block", "query_block").withColumn(
                "candidate_block", _explode_range(self.candidate_blocks)
            ),
            self.candidates.withColumnRenamed("block", "candidate_block").withColumn(
                "query_block", _explode_range(self.query_blocks)
            ),
            *([] if requests is None else [requests]),
        ]
        block_pair_id = F.col("query_block") * self.candidate_blocks + F.col(
            "candidate_block"
        )
        tile_id = block_pair_id * self.lists + F.col("list")
        n_tiles = self.query_blocks * self.candidate_blocks * self.lists
        n_partitions = min(n_tiles, get_shuffle_partitions(self.queries.sparkSession))
        partitioned_df = (
            union_all(
                df.withColumn("turn", F.lit(turn))
                for turn, df in zip(_TURNS, tile_inputs)
            )
            .withColumn("step", tile_id * len(_TURNS) + F.col("turn"))
            .repartitionById(n_partitions, (tile_id % n_partitions).cast("int"))
            .sortWithinPartitions("step")
            .drop("query_block", "candidate_block", "turn")
        )
        return map_batches(
            partitioned_df,
            partial(_process_tiles, work=work, last_turn=len(tile_inputs) - 1),
            _ENTRY_SCHEMA,
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    components = F.transform("vector", lambda x: F.coalesce(x.cast("bigint"), F.lit(0)))
    typed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), components.alias("vector")
    )
    return typed_vectors.dropna().distinct()


def _select_top_entries(
    entries: DataFrame, limit: int, *partition_cols: str
) -> DataFrame:
    window = Window.partitionBy("query", *partition_cols).orderBy(
        F.desc("score"), "vec_id"
    )
    return entries.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _estimate_centroids(candidates: DataFrame, dimensions: int) -> np.ndarray:
    """Return the origin and the mean of each near-duplicate cluster sampled more than once."""
    rows = (
        candidates.orderBy(F.xxhash64("vec_id", "vector"))
        .select("vector")
        .take(CENTRE_SAMPLE)
    )
    sample = np.zeros((len(rows), dimensions))
    centroids = [np.zeros(dimensions)]
    for padded, row in zip(sample, rows):
        padded[: len(row.vector)] = row.vector
    while len(sample):
        in_cluster = np.linalg.norm(
            sample - sample[0], axis=1
        ) <= NEAR * np.linalg.norm(sample[0])
        if in_cluster.sum() > 1:
            centroids.append(sample[in_cluster].mean(axis=0))
        sample = sample[~in_cluster]
    return np.array(centroids).astype(np.int64)


def _serialize_block(block: pa.Table, centroids: np.ndarray, lists: int) -> pa.Table:
    """Return one serialized `_Block` per list, using the smallest integer dtype for its values."""
    block, dimensions = block.sort_by("vec_id"), centroids.shape[1]
    (first_row,), vectors = block[:1].to_pylist(), block["vector"].combine_chunks()
    components = vectors.flatten().to_numpy()
    dtype = np.min_scalar_type(-int(np.abs(components).max(initial=0)) - 1)
    values = np.zeros((len(block), dimensions), dtype)
    values[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = components
    vector_numbers = np.arange(len(block)) * first_row["blocks"] + first_row["block"]

    def serialize_list(list_idx: int) -> bytes:
        in_list = np.arange(dimensions) % lists == list_idx
        buffer = io.BytesIO()
        residuals = values[:, ~in_list].astype(np.int64)
        centroid_residuals = centroids[:, ~in_list]
        if first_row["is_query"]:
            pruning_fields = {"products": residuals @ centroid_residuals.T}
        else:
            distances = np.array(
                [
                    np.linalg.norm(residuals - centroid, axis=1)
                    for centroid in centroid_residuals
                ]
            )
            pruning_fields = {
                "nearest": distances.argmin(axis=0).astype(np.uint8),
                "offset": distances.min(0),
            }
        ids = block["vec_id"].to_numpy()
        residual_norms = np.linalg.norm(residuals, axis=1)
        for array in _Block(
            vector_numbers, ids, values[:, in_list], residual_norms, **pruning_fields
        ):
            np.save(buffer, array)
        return buffer.getvalue()

    block_key = {"is_query": first_row["is_query"], "block": first_row["block"]}
    rows = [
        {**block_key, "list": list_idx, "packed": serialize_list(list_idx)}
        for list_idx in range(lists)
    ]
    return pa.Table.from_pylist(rows)


def _process_tiles(
    batches: Iterator[pa.RecordBatch], work: _TileHandler, last_turn: int
) -> Iterator[list]:
    """Run `work` per tile, caching its two blocks across requests. Empty blocks have no row."""
    current_tile_id, blocks = None, []
    for step, batch in iter_key_runs(batches, "step"):
        tile_id, turn = divmod(step, len(_TURNS))
        if tile_id != current_tile_id:
            current_tile_id, blocks = tile_id, []
        if turn != _REQUESTS:
            buffer = io.BytesIO(batch["packed"][0].as_py())
            blocks.append(_Block(*(np.load(buffer) for _ in _Block._fields)))
        if turn == last_turn and len(blocks) == 2:
            queries, candidates = blocks
            for query_idx, candidate_idx, scores in work(queries, candidates, batch):
                yield [
                    queries.numbers[query_idx],
                    queries.ids[query_idx],
                    candidates.numbers[candidate_idx],
                    candidates.ids[candidate_idx],
                    pa.repeat(batch["list"][0], len(scores)),
                    scores,
                ]


def _compute_partial_scores(
    queries: _Block, candidates: _Block, query_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `query_idx` with their partial scores against every candidate."""
    max_abs_values = (
        int(np.abs(block.values).max()) for block in (queries, candidates)
    )
    # float64 matrix multiplication is much faster, and exact as long as no sum exceeds 53 bits.
    dtype = (
        np.float64
        if math.prod(max_abs_values) * queries.values.shape[1] < 2**53
        else np.int64
    )
    candidate_matrix = candidates.values.astype(dtype).T
    batch_size = max(MAX_SCORES_PER_BATCH // len(candidates.ids), 1)
    for start in range(0, len(query_idx), batch_size):
        batch_query_idx = query_idx[start : start + batch_size]
        scores = (
            queries.values[batch_query_idx].astype(dtype) @ candidate_matrix
        ).astype(np.int64)
        scores[queries.ids[batch_query_idx, None] == candidates.ids] = _EXCLUDED_SCORE
        yield batch_query_idx, scores


def _scan_top_entries(
    queries: _Block, candidates: _Block, _: pa.RecordBatch, depth: int
) -> Iterator[tuple]:
    """Yield the top `depth` entries of each query's list, breaking ties by the smaller id."""
    kth = max(len(candidates.ids) - depth, 0)
    for batch_query_idx, scores in _compute_partial_scores(
        queries, candidates, np.arange(len(queries.ids))
    ):
        threshold = np.partition(scores, kth, axis=1)[:, kth, None]
        row_idx, candidate_idx = np.nonzero(
            scores >= np.maximum(threshold, _EXCLUDED_SCORE + 1)
        )
        order = np.lexsort((-scores[row_idx, candidate_idx], row_idx))
        top_idx = order[
            np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < depth
        ]
        yield batch_query_idx[row_idx[top_idx]], candidate_idx[top_idx], scores[
            row_idx[top_idx], candidate_idx[top_idx]
        ]


def _scan_above_threshold(
    queries: _Block, candidates: _Block, cutoffs: pa.RecordBatch, lists: int
) -> Iterator[tuple]:
    """Yield entries that score at least ceil(required score / `lists`) and survive pruning.

    A candidate with a larger id than the cutoff entry loses ties, so it requires cutoff + 1. This
    avoids collecting every candidate when they all tie for a query.
    """
    requested_idx = np.searchsorted(queries.numbers, cutoffs["query"].to_numpy())
    cutoff, cutoff_id = np.zeros((2, len(queries.ids), 1), np.int64)
    cutoff[requested_idx, 0], cutoff_id[requested_idx, 0] = (
        cutoffs["score"],
        cutoffs["vec_id"],
    )
    tie_threshold = -(-cutoff // lists)
    strict_threshold = -(-(cutoff + 1) // lists)
    for batch_query_idx, scores in _compute_partial_scores(
        queries, candidates, requested_idx
    ):
        threshold = np.where(
            candidates.ids <= cutoff_id[batch_query_idx],
            tie_threshold[batch_query_idx],
            strict_threshold[batch_query_idx],
        )
        row_idx, candidate_idx = np.nonzero(scores >= threshold)
        query_idx = batch_query_idx[row_idx]
        qualifying_scores = scores[row_idx, candidate_idx]
        # Near-duplicates pass a threshold together, so prune with the Cauchy-Schwarz bound. It is
        # tight relative to the origin if the query is in the cluster, and relative to the centroid
        # otherwise. The tolerance covers floating-point error in the norms.
        deficit = np.clip(
            cutoff[query_idx, 0] - qualifying_scores, -int(MAX_SCORE), int(MAX_SCORE)
        )
        centroid_deficit = (
            deficit - queries.products[query_idx, candidates.nearest[candidate_idx]]
        )
        query_residual_norm = queries.rest[query_idx] * (1 + 1e-9)
        can_reach_cutoff = (
            deficit <= query_residual_norm * candidates.rest[candidate_idx]
        )
        can_reach_cutoff &= (
            centroid_deficit <= query_residual_norm * candidates.offset[candidate_idx]
        )
        yield query_idx[can_reach_cutoff], candidate_idx[
            can_reach_cutoff
        ], qualifying_scores[can_reach_cutoff]


def _lookup_partial_scores(
    queries: _Block, candidates: _Block, pairs: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield the partial score of each requested pair."""
    batch_size = max(MAX_SCORES_PER_BATCH // queries.values.shape[1], 1)
    for start in range(0, len(pairs), batch_size):
        batch = pairs.slice(start, batch_size)
        query_idx = np.searchsorted(queries.numbers, batch["query"].to_numpy())
        candidate_idx = np.searchsorted(
            candidates.numbers, batch["candidate"].to_numpy()
        )
        products = (
            queries.values[query_idx].astype(np.int64)
            * candidates.values[candidate_idx]
        )
        yield query_idx, candidate_idx, products.sum(axis=1)
