"""Vectorised text processing within a task, about one megabyte at a time.

Short texts are grouped into chunks and long texts are processed in slices. This keeps a task's
memory usage close to the size of its longest text, without truncation.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text. Most chunks fit in a single slice.
CHUNK_BYTES = 768 << 10
SLICE_BYTES = 1 << 20

# Several copies of each batch are held off-heap while it is transferred to a task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 * CHUNK_BYTES

# `bytes.translate` table that lowercases A-Z and leaves all other bytes unchanged.
LOWERCASE_TABLE = bytes(range(256)).lower()

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Items(NamedTuple):
    """Flattened words, lines or other text segments in row order, with their source row indices."""

    values: pa.Array
    rows: np.ndarray


class WordSlice(NamedTuple):
    """Consecutive words and their row indices. The first `carried` overlap the previous slice."""

    words: pa.Array
    rows: np.ndarray
    carried: int
    is_last: bool


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `work` with `mapInArrow`, casting each list of columns it yields to `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the session sets it explicitly."""
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply `work` to each chunk of `rows` to produce the columns of `schema`."""
    return map_batches(rows, lambda batches: map(work, chunks(batches, text)), schema)


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `CHUNK_BYTES` of text."""
    for batch in batches:
        yield from split_batch_by_weight(
            batch, pc.binary_length(batch[text]).to_numpy(), CHUNK_BYTES
        )


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose total weight, excluding the first row, is at most `limit`."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    )
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(value, slice)` for each run of rows with the same integer `key` within a batch."""
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield int(keys[start]), batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def get_utf8_buffer(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a zero-copy view of the contiguous UTF-8 buffer and the text offsets within it."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return memoryview(data)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, translation: bytes | None = None) -> Items:
    """Split texts on ASCII whitespace after applying an optional `bytes.translate` table."""
    return _split_buffer(*get_utf8_buffer(texts), translation)


def iter_word_slices(
    texts: pa.Array, translation: bytes, overlap: int = 0
) -> Iterator[WordSlice]:
    """Yield the same words as `split_words`, processing about `SLICE_BYTES` of text at a time.

    At least one slice is yielded, and words are never split. Each slice starts with the preceding
    `overlap` words, so every n-gram of `overlap` + 1 words is fully contained in exactly one slice.
    """
    data, offsets = get_utf8_buffer(texts)
    separators = bytes(
        byte for byte in range(256) if translation[byte : byte + 1].isspace()
    )
    words = pa.array([], pa.string())
    rows = np.empty(0, np.int64)
    for start, stop in iter_slice_bounds(
        data, re.compile(b"[%b]" % re.escape(separators))
    ):
        new_words = _split_buffer(
            data[start:stop], np.clip(offsets, start, stop) - start, translation
        )
        n_overlap = min(overlap, len(words))
        words = pa.concat_arrays([words[len(words) - n_overlap :], new_words.values])
        rows = np.concatenate([rows[len(rows) - n_overlap :], new_words.rows])
        yield WordSlice(words, rows, n_overlap, stop == len(data))


def iter_slice_bounds(
    data: bytes | memoryview, separator: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` offsets, ending each slice at the first separator after `SLICE_BYTES`."""
    start = 0
    while match := separator.search(data, start + SLICE_BYTES):
        yield start, match.start()
        start = match.start()
    yield start, len(data)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram of `size` words within a single text."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, size):
        ngram_hashes = ngram_hashes * HASH_MULTIPLIER + hashes[offset : offset + count]
    starts = np.flatnonzero(rows[:count] == rows[size - 1 :])
    return starts, ngram_hashes[starts]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _split_buffer(
    data: memoryview, offsets: np.ndarray, translation: bytes | None
) -> Items:
    buffers = offsets.astype(np.int32), data.tobytes().translate(translation)
    texts = pa.StringArray.from_buffers(len(offsets) - 1, *map(pa.py_buffer, buffers))
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return Items(
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )
