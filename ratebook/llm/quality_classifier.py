"""Text quality scoring with logistic regression on hashed word n-grams.

Training uses per-coordinate FTRL-Proximal updates (McMahan et al., 2013), whose L1 term leaves most
weights at exactly zero. Each epoch trains on shards of the labelled rows in parallel from the same
initial state and averages their updates (McDonald et al., 2010). The model size depends only on
`hash_bits`, not on the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    chunks,
    hash_ngrams,
    hash_words,
    map_batches,
    map_chunks,
    iter_word_slices,
)
from ratebook.llm.corpus import doc_id, sanitize_text

# At these limits the model takes 64 MB and the broadcast labels about 100 MB.
MAX_HASH_BITS = 22
MAX_TRAINING_ROWS = 2_000_000

# Each text is tokenised twice: once into case-sensitive words and once into punctuation runs.
_IS_WORD_BYTE = [byte > 127 or chr(byte).isalnum() for byte in range(256)]
_TRANSLATION_TABLES = tuple(
    bytes(
        byte if is_word == keep_words else ord(" ")
        for byte, is_word in enumerate(_IS_WORD_BYTE)
    )
    for keep_words in (True, False)
)

# In each pass, a token equal to the previous one is replaced with a special repeat token. This lets
# the model generalise about repetition regardless of which token is repeated.
_REPEAT_TOKENS = ("same word", "same punctuation")

_INTERCEPT_INDEX = 0


@dataclass(frozen=True)
class NgramFeatureHasher:
    """Hashes n-grams of up to `max_ngram` words or punctuation runs to `hash_bits` bits."""

    hash_bits: int = 18
    max_ngram: int = 2

    def __post_init__(self):
        if not (1 <= self.hash_bits <= MAX_HASH_BITS and self.max_ngram >= 1):
            raise ValueError(
                f"expected 1 <= hash_bits <= {MAX_HASH_BITS} and max_ngram >= 1"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors as (row indices, feature indices, values), sorted by row.

        Each value is the square root of the feature's relative frequency in the text, so short and
        long texts have similar norms. Every vector also includes the intercept, with value one.
        """
        entries = np.arange(len(texts)) << self.hash_bits | _INTERCEPT_INDEX
        counts = np.ones(len(texts), np.int64)
        for keys in self._occurrences(texts):
            key_counts = np.unique(keys, return_counts=True)
            entries, counts = map(np.concatenate, zip((entries, counts), key_counts))
            order = np.argsort(entries, kind="stable")
            run_starts = np.flatnonzero(np.diff(entries[order], prepend=-1))
            entries = entries[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        rows = entries >> self.hash_bits
        features = entries & ((1 << self.hash_bits) - 1)
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return rows, features, np.where(features == _INTERCEPT_INDEX, 1.0, values)

    def _occurrences(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array per slice, packing each n-gram's row and feature into an integer."""
        for table, repeat_hash in zip(
            _TRANSLATION_TABLES, hash_words(pa.array(_REPEAT_TOKENS))
        ):
            # Overlap by one extra word to detect whether an n-gram's first word is a repeat.
            for words, rows, n_overlap, _ in iter_word_slices(
                texts, table, overlap=self.max_ngram
            ):
                hashes, keys = hash_words(words), []
                hashes[1:][
                    (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
                ] = repeat_hash
                for size in range(1, self.max_ngram + 1):
                    starts, ngrams = hash_ngrams(hashes, rows, size)
                    buckets = (ngrams >> (64 - self.hash_bits)).view(np.int64)
                    packed = rows[starts] << self.hash_bits | np.maximum(
                        buckets, _INTERCEPT_INDEX + 1
                    )
                    keys.append(packed[starts + size > n_overlap])
                yield np.concatenate(keys)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal learning rate schedule (`alpha`, `beta`) and regularisation (`l1`, `l2`)."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute regularised weights from each feature's adjusted and squared gradient sums."""
        adjusted, squared = state.T
        thresholded = np.sign(adjusted) * np.maximum(np.abs(adjusted) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(squared)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place with one example."""
        active = state[features]
        weights = self.weights(active)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        squared = active[:, 1] + gradient**2
        active[:, 0] += (
            gradient - (np.sqrt(squared) - np.sqrt(active[:, 1])) / self.alpha * weights
        )
        active[:, 1] = squared
        state[features] = active


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A trained logistic regression model with one weight per hashed feature."""

    features: NgramFeatureHasher
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 40_000,
        epochs: int = 3,
        shard_rows: int = 4_000,
        features: NgramFeatureHasher = NgramFeatureHasher(),
        ftrl: FtrlParams = FtrlParams(),
    ) -> "QualityClassifier":
        """Train on the texts of at most `max_training_rows` labelled documents, sampled by hash.

        `labels` has columns `doc_id` and `quality` (1 for good, 0 for bad). Null ids and labels are
        ignored, a document with conflicting labels is treated as good, and duplicate rows count
        once. With no labels, the model scores every text 0.5.
        """
        if not (0 < max_training_rows <= MAX_TRAINING_ROWS and shard_rows > 0):
            raise ValueError(
                f"expected 0 < max_training_rows <= {MAX_TRAINING_ROWS}, shard_rows > 0"
            )
        id_hash = F.xxhash64("doc_id")
        labelled = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy(doc_id())
            .agg(F.max("quality").cast("int").alias("label"))
            .join(docs.select(doc_id()), "doc_id", "left_semi")
        )
        n_labelled = max(labelled.count(), 1)
        # Prefilter so the task that selects the lowest hashes gets only about twice the rows needed.
        is_candidate = (
            id_hash / 2.0**64 + 0.5 <= (2 * max_training_rows + 100) / n_labelled
        )
        sample = labelled.filter(is_candidate).orderBy(id_hash).limit(max_training_rows)
        n_shards = math.ceil(min(n_labelled, max_training_rows) / shard_rows)
        examples = (
            docs.select(doc_id(), sanitize_text())
            .join(F.broadcast(sample), "doc_id")
            .withColumn("shard", F.pmod(id_hash, F.lit(n_shards)).cast("int"))
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", id_hash, F.xxhash64("text"))
            .persist()
        )
        state = np.zeros((1 << features.hash_bits, 2))
        try:
            for _ in range(epochs):
                state = (
                    state
                    + _sum_shard_updates(examples, state, features, ftrl) / n_shards
                )
        finally:
            examples.unpersist()
        return cls(features, ftrl.weights(state))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the predicted probability that the text is good.

        The score depends only on the text. Null and empty texts are scored by the intercept alone,
        and long texts are processed in overlapping slices. Duplicate rows and null ids pass
        through, and empty input returns an empty result.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        features = self.features

        def score_chunk(chunk: pa.RecordBatch) -> list:
            rows, indices, values = features.of(chunk["text"])
            return [
                chunk["doc_id"],
                _sigmoid(np.bincount(rows, weights.value[indices] * values)),
            ]

        texts = docs.select(doc_id(), sanitize_text())
        return map_chunks(texts, score_chunk, "doc_id bigint, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = (*astuple(self.features), self.weights.astype("<f8").tobytes())
        model_df = spark.createDataFrame(
            [row], "hash_bits int, max_ngram int, weights binary"
        )
        model_df.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a model written by `save`."""
        hash_bits, max_ngram, weights = spark.read.parquet(path).first()
        return cls(
            NgramFeatureHasher(hash_bits, max_ngram), np.frombuffer(weights, "<f8")
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def _sum_shard_updates(
    examples: DataFrame,
    state: np.ndarray,
    features: NgramFeatureHasher,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Run one training epoch and return the sum of the per-shard updates to `state`."""
    initial_state = examples.sparkSession.sparkContext.broadcast(state)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks(batches):
            rows, indices, values = features.of(chunk["text"])
            bounds = pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1)))
            metadata = zip(
                *(chunk[name].to_pylist() for name in ("shard", "doc_id", "label"))
            )
            for (shard, document_id, label), (start, end) in zip(metadata, bounds):
                yield shard, document_id, (indices[start:end], values[start:end], label)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, shard_examples in groupby(iter_examples(batches), itemgetter(0)):
            shard_state = initial_state.value.copy()
            for _, doc_examples in groupby(shard_examples, itemgetter(1)):
                ftrl.learn(shard_state, *next(doc_examples)[2])
            delta = shard_state - initial_state.value
            updated_indices = np.flatnonzero(delta.any(axis=1))
            yield [
                updated_indices,
                delta[updated_indices, 0],
                delta[updated_indices, 1],
            ]

    sums = (
        map_batches(
            examples, train_shards, "feature int, adjusted double, squared double"
        )
        .groupBy("feature")
        .agg(F.sum("adjusted"), F.sum("squared"))
        .toArrow()
    )
    updated_indices, *columns = (column.to_numpy() for column in sums.columns)
    total_delta = np.zeros_like(state)
    total_delta[updated_indices] = np.column_stack(columns)
    return total_delta
