"""A NumPy-backed open-addressing hash table that assigns one slot to each distinct n-gram in a batch."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

_EMPTY_SLOT = -1


@dataclass(frozen=True)
class NGramHashTable:
    """Interned n-grams, with hash `keys`, feature `buckets` and `counts` per slot. `slots` maps occurrences to slots.

    Empty slots have a count of 0. The bucket is computed once per slot rather than once per occurrence.
    """

    keys: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    slots: np.ndarray

    @classmethod
    def intern(
        cls,
        grams: list[bytes],
        n_buckets: int,
        hash_fn: Callable[[bytes], int] = xxh64_intdigest,
    ) -> Self:
        """Bulk-insert all occurrences using linear probing, with a load factor below 0.5.

        In each round, every empty slot that is probed is assigned to one of the occurrences probing it. Occurrences
        whose key and bytes match their slot are resolved, and the rest probe the next slot. Distinct n-grams therefore
        never share a slot, even if their keys collide.
        """
        capacity = 2 << len(grams).bit_length()
        values = np.fromiter(grams, object, len(grams))
        hashes = np.fromiter(map(hash_fn, grams), np.uint64, len(grams))
        keys = np.zeros(capacity, np.uint64)
        slot_to_gram = np.full(capacity, _EMPTY_SLOT, np.int32)
        slots = (hashes % capacity).astype(np.intp)
        pending = np.arange(len(grams))
        while len(pending):
            probed = slots[pending]
            is_empty = slot_to_gram[probed] == _EMPTY_SLOT
            new_slots = probed[is_empty]
            slot_to_gram[new_slots] = pending[is_empty]
            keys[new_slots] = hashes[slot_to_gram[new_slots]]
            is_match = keys[probed] == hashes[pending]
            is_match[is_match] = (
                values[slot_to_gram[probed[is_match]]] == values[pending[is_match]]
            )
            pending = pending[~is_match]
            slots[pending] = (slots[pending] + 1) % capacity

        occupied = np.flatnonzero(slot_to_gram != _EMPTY_SLOT)
        buckets = np.zeros(capacity, np.int32)
        buckets[occupied] = (
            np.fromiter(
                map(crc32, values[slot_to_gram[occupied]].tolist()),
                np.int64,
                len(occupied),
            )
            % n_buckets
        )
        return cls(keys, buckets, np.bincount(slots, minlength=capacity), slots)

    def add_counts_to(self, totals: np.ndarray) -> None:
        """Add each slot's count to its bucket in `totals`, in place."""
        np.add.at(totals, self.buckets, self.counts)

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up the bucket value for each n-gram occurrence."""
        return bucket_values[self.buckets[self.slots]]
