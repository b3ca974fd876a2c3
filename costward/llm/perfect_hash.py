"""Minimal perfect hashing using hash and displace (Belazzougui et al., 2009).

Each key is represented by two independent 64-bit hashes. The first selects one of n buckets, whose
pilot maps its keys to the n slots: a non-negative pilot seeds a rehash of the second hash, and a
negative pilot directly encodes the slot of a singleton bucket. Storage is four bytes per key.
"""

import numpy as np

from costward.llm.arrays import splitmix64

PILOT = np.dtype("<i4")
_MAX_PILOT = 100_000


def compute_buckets(hashes: np.ndarray, size: int) -> np.ndarray:
    return (splitmix64(hashes) % np.uint64(size)).astype(np.int64)


def compute_slots(
    second_hashes: np.ndarray, pilots: np.ndarray, size: int
) -> np.ndarray:
    """Map keys to slots using their bucket pilots. An unknown key collides with an existing key."""
    hashed_slots = compute_buckets(
        second_hashes.astype(np.uint64) ^ splitmix64(pilots), size
    )
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket so that n distinct keys map to n slots without collisions.

    The largest buckets are placed first, while most slots are free. Each pilot is tested on all
    pending buckets of one size at once, and accepted where the slots are free and do not collide.
    """
    size = len(hashes)
    buckets = compute_buckets(hashes, size)
    key_order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets, minlength=size)[buckets[key_order]]
    pilots = np.zeros(size, PILOT)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = key_order[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        pilot = 0
        while len(pending):
            if pilot > _MAX_PILOT:
                raise ValueError("The keys of a perfect hash function must be distinct")
            slots = compute_slots(second_hashes[pending], np.array([pilot]), size)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = ((slot_counts[inverse] == 1) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pilots[buckets[pending[collision_free, 0]]] = pilot
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[buckets[key_order[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots
