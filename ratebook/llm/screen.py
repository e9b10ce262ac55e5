"""A size-bounded Bloom filter that lets tasks prefilter rows before an exact join."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import map_chunks

# 32 MB. Exceeding the filter's capacity only raises its false positive rate.
MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class Screen:
    """A broadcast Bloom filter of uint64 hashes. Allows false positives but no false negatives."""

    cells: Broadcast

    @classmethod
    def of(
        cls,
        df: DataFrame,
        text_col: str,
        hash_fn: Callable[[pa.RecordBatch], np.ndarray],
        n_bits: int,
    ) -> "Screen":
        """Build a filter by applying `hash_fn` to chunks of `df`, which are sized by `text_col`."""
        n_cells = max(min(n_bits, MAX_BLOOM_BITS) // 64, 1)

        def compute_cell_masks(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return _places(np.unique(hash_fn(chunk)), n_cells)

        cell_masks = map_chunks(
            df, compute_cell_masks, "cell bigint, bits bigint", text_col
        )
        merged_masks = (
            cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        cell_idx, masks = _places(hashes, len(self.cells.value))
        return self.cells.value[cell_idx] & masks == masks


def _places(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to the index of a 64-bit cell and a mask of its two bits in that cell."""
    masks = (np.uint64(1) << (hashes >> 20 & 63)) | (
        np.uint64(1) << (hashes >> 26 & 63)
    )
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), masks.view(np.int64)
