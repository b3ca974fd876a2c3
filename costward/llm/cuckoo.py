"""A cuckoo filter (Fan et al., 2014) that supports batch operations and duplicate keys."""

import io

import numpy as np

from costward.llm.arrays import splitmix64

BUCKET_SLOTS = 4
_MAX_LOAD = 0.9
_MAX_MOVES = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """An approximate multiset of 64-bit hashes that may overcount but never undercounts.

    Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived
    from the other and the fingerprint, so entries can be moved and removed without their keys.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def with_room_for(cls, capacity: int) -> "CuckooFilter":
        n_buckets = 2 ** max(1, int(capacity / (BUCKET_SLOTS * _MAX_LOAD)).bit_length())
        return cls(np.zeros((n_buckets, BUCKET_SLOTS), "<u2"))

    @classmethod
    def from_bytes(cls, content: bytes) -> "CuckooFilter":
        return cls(np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, self.slots)
        return buffer.getvalue()

    def count(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._entries(hashes)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).sum(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert the keys, adding a slot to every bucket whenever the eviction limit is reached."""
        buckets, fingerprints = self._entries(hashes)
        rng, attempts = np.random.default_rng(0), 0
        while len(fingerprints):
            if (attempts := attempts + 1) % _MAX_MOVES == 0:
                self.slots = np.pad(self.slots, [(0, 0), (0, 1)])
            rows, first_idx = np.unique(buckets, return_index=True)
            is_empty = self.slots[rows] == _EMPTY_SLOT
            eviction_slots = rng.integers(self.slots.shape[1], size=len(rows))
            columns = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            fingerprints[first_idx], self.slots[rows, columns] = (
                self.slots[rows, columns],
                fingerprints[first_idx],
            )
            pending = fingerprints != _EMPTY_SLOT
            buckets = self._other(buckets[pending], fingerprints[pending])
            fingerprints = fingerprints[pending]

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one entry per key. Every key must have been inserted previously."""
        buckets, fingerprints = self._entries(hashes)
        while len(fingerprints):
            in_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            rows, first_idx = np.unique(buckets, return_index=True)
            matches = self.slots[rows] == fingerprints[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("Only inserted keys can be deleted from a cuckoo filter")
            self.slots[rows, matches.argmax(axis=1)] = _EMPTY_SLOT
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _entries(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = splitmix64(hashes)
        fingerprints = np.maximum(mixed >> np.uint64(48), _EMPTY_SLOT + 1).astype(
            self.slots.dtype
        )
        return (mixed % np.uint64(len(self.slots))).astype(np.int64), fingerprints

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        xor_masks = splitmix64(fingerprints) % np.uint64(
            len(self.slots) - 1
        ) + np.uint64(1)
        return buckets ^ xor_masks.astype(np.int64)
