"""Cuckoo filter (Fan et al., 2014) with vectorised insert, delete and lookup of 64-bit hashes."""

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500

_EMPTY_SLOT = 0
_FINGERPRINT_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Probabilistic set with no false negatives and a false positive rate up to about 1 in 8,000.

    Each item is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived
    from the other and the fingerprint, so a fingerprint can be relocated without the original hash.
    """

    def __init__(self, slots: bytes):
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing `hashes` with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            if cuckoo_filter.insert(hashes):
                return cuckoo_filter
            n_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if they do not fit, in which case the filter must be rebuilt."""
        fingerprints, buckets = self._locate(np.sort(hashes))
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Each step inserts one fingerprint per bucket, evicting another if the bucket is full.
            bucket, selected = np.unique(buckets, return_index=True)
            is_empty = self._slots[bucket] == _EMPTY_SLOT
            eviction_slot = rng.integers(SLOTS_PER_BUCKET, size=len(selected))
            slot = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slot
            )
            self._slots[bucket, slot], fingerprints[selected] = (
                fingerprints[selected],
                self._slots[bucket, slot],
            )
            buckets[selected] = self._other(bucket, fingerprints[selected])
            is_pending = fingerprints != _EMPTY_SLOT
            fingerprints = fingerprints[is_pending]
            buckets = buckets[is_pending]
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Deleting a hash that was never inserted may remove a different item."""
        fingerprints, buckets = self._locate(hashes)
        # Each step clears one fingerprint per bucket, so this many steps cover both buckets.
        for step in range(2 * SLOTS_PER_BUCKET):
            if step == SLOTS_PER_BUCKET:
                buckets = self._other(buckets, fingerprints)
            matches = self._slots[buckets] == fingerprints[:, None]
            match_indices = np.flatnonzero(matches.any(axis=1))
            selected = match_indices[
                np.unique(buckets[match_indices], return_index=True)[1]
            ]
            self._slots[buckets[selected], matches[selected].argmax(axis=1)] = (
                _EMPTY_SLOT
            )
            fingerprints = np.delete(fingerprints, selected)
            buckets = np.delete(buckets, selected)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum((hashes >> 48) & 0xFFFF, 1).astype(np.uint16)
        return fingerprints, hashes & (len(self._slots) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * _FINGERPRINT_MULTIPLIER)) & (
            len(self._slots) - 1
        )
