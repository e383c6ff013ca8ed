"""A minimal perfect hash over byte strings, using hash and displace (Belazzougui et al., 2009)."""

import itertools
from typing import NamedTuple, Self

import numpy as np

from tabwright.llm.batches import hash_bytes, splitmix64

_KEYS_PER_BUCKET = 2
_SEED_BATCH_SIZE = 64


class PerfectHash(NamedTuple):
    """Maps ``size`` known keys to distinct slots in ``[0, size)``. Unknown keys get arbitrary slots.

    A key's hash selects a bucket. The bucket's entry is a seed that places all its keys without
    collisions or, for a single-key bucket, the bitwise complement of that key's slot.
    """

    entries: np.ndarray
    size: int

    @classmethod
    def of(cls, keys: list[bytes]) -> Self:
        """Build the hash from a non-empty list of unique keys."""
        hashes = hash_bytes(keys)
        if len(set(hashes.tolist())) < len(keys):
            raise ValueError("the keys must differ")
        entries = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        buckets = (hashes % np.uint64(len(entries))).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(entries))
        bucket_hashes = np.split(hashes[np.argsort(buckets)], np.cumsum(sizes))

        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            entries[bucket], slots = _find_displacement(bucket_hashes[bucket], occupied)
            occupied[slots] = True
        entries[sizes == 1] = ~np.flatnonzero(~occupied)
        return cls(entries, len(keys))

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """Return the slot for each key."""
        hashes = hash_bytes(keys)
        entries = self.entries[hashes % np.uint64(len(self.entries))]
        return np.where(
            entries < 0, ~entries, _hash_to_slots(hashes, entries, self.size)
        )


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (splitmix64(hashes + seeds.astype(np.uint64)) % np.uint64(size)).astype(
        np.int64
    )


def _find_displacement(
    hashes: np.ndarray, occupied: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the first seed that maps a bucket's keys to distinct free slots, and those slots."""
    for start in itertools.count(0, _SEED_BATCH_SIZE):
        seeds = np.arange(start, start + _SEED_BATCH_SIZE)
        slots = np.sort(_hash_to_slots(hashes, seeds[:, None], len(occupied)))
        is_collision_free = ~occupied[slots].any(axis=1) & np.diff(slots).all(axis=1)
        if is_collision_free.any():
            return seeds[is_collision_free.argmax()], slots[is_collision_free.argmax()]
