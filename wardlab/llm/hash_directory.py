"""The directory of an extendible hash table (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the keys with a given bit prefix, and its id is a 1 bit followed by that prefix. Bucket 1 therefore
holds all keys, and bucket `b` splits into `2b` and `2b + 1`.
"""

from collections.abc import Iterable

import numpy as np

ROOT_BUCKET = 1


def local_depth(bucket: int) -> int:
    """Return the number of leading bits shared by all keys in a bucket."""
    return bucket.bit_length() - 1


def bucket_slot_range(bucket: int, depth: int) -> slice:
    """Return the range of `depth`-bit key prefixes that map to a bucket."""
    free_bits = depth - local_depth(bucket)
    return slice(
        (bucket << free_bits) - (1 << depth), ((bucket + 1) << free_bits) - (1 << depth)
    )


class HashDirectory:
    """Maps key prefixes to buckets: `slots[i]` is the bucket for keys whose first `depth` bits equal `i`."""

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(map(local_depth, buckets))
        self.slots = np.zeros(1 << self.depth, np.int32)
        for bucket in buckets:
            self.slots[bucket_slot_range(bucket, self.depth)] = bucket

    def split(self, bucket: int) -> tuple[int, int]:
        """Split a bucket on its next key bit, doubling the directory if the local depth equals the global depth."""
        if local_depth(bucket) == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        children = 2 * bucket, 2 * bucket + 1
        for child in children:
            self.slots[bucket_slot_range(child, self.depth)] = child
        return children

    def split_overfull(
        self, buckets: Iterable[int], slot_sizes: np.ndarray, capacity: int
    ) -> dict[int, int]:
        """Split the given buckets until each fits `capacity`, and return the size in bytes of each resulting bucket.

        `slot_sizes` holds the total bytes per fixed-length key prefix. That prefix length is the maximum split depth.
        """
        max_depth = local_depth(len(slot_sizes))
        pending = list(buckets)
        bucket_sizes = {}
        while pending:
            bucket = pending.pop()
            size = int(slot_sizes[bucket_slot_range(bucket, max_depth)].sum())
            if size > capacity and local_depth(bucket) < max_depth:
                pending += self.split(bucket)
            else:
                bucket_sizes[bucket] = size
        return bucket_sizes
