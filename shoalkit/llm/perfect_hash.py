"""Minimal perfect hashing of 64-bit keys using "hash and displace" (Belazzougui et al., 2009).

Keys are hashed into buckets of about two keys each. Every bucket stores one number, its *pilot*: a seed that hashes
its keys to slots without collisions. A single-key bucket stores the bitwise complement of a free slot instead. As a
result, n keys occupy exactly the slots 0 to n - 1, and a slot lookup takes one read.
"""

from __future__ import annotations

import numpy as np

from shoalkit.llm.texts import HASH_MULTIPLIER, hash_bucket, splitmix64

PILOT_DTYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys to fingerprints. The hash is collision-free, so a stored fingerprint always detects a missing key."""
    return splitmix64(keys.view(np.uint64) + HASH_MULTIPLIER)


def bucket_count(n_keys: int) -> int:
    return n_keys // KEYS_PER_BUCKET + 1


def bucket_indices(key_hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each fingerprint in a table of ``n_keys`` keys."""
    return hash_bucket(key_hashes, bucket_count(n_keys))


def slot_indices(key_hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each fingerprint, given its bucket's pilot. A missing key maps to an arbitrary slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        hash_bucket(key_hashes ^ splitmix64(pilots.astype(np.int64) + 1), n_keys),
    )


def find_pilots(key_hashes: np.ndarray) -> np.ndarray:
    """Find pilots for distinct fingerprints, largest buckets first. Equal-sized buckets try each seed as a batch."""
    n_keys = len(key_hashes)
    if len(np.unique(key_hashes)) < n_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = bucket_indices(key_hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, dtype=bool)
    slot_owners = np.empty(n_keys, np.int64)
    order = np.argsort(buckets, kind="stable")
    key_bucket_sizes = bucket_sizes[buckets[order]]
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = order[key_bucket_sizes == bucket_size].reshape(-1, bucket_size)
        seed = 0
        while len(pending):
            candidate_slots = slot_indices(
                key_hashes[pending], np.array([seed]), n_keys
            )
            slot_owners[candidate_slots] = pending
            is_placed = (
                ~is_occupied[candidate_slots]
                & (slot_owners[candidate_slots] == pending)
            ).all(axis=1)
            is_occupied[candidate_slots[is_placed]] = True
            pilots[buckets[pending[is_placed, 0]]] = seed
            pending, seed = pending[~is_placed], seed + 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
