"""Shingling, MinHash signatures, and Bayesian early pruning of candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlab.llm.blocks import concat_ranges, run_offsets
from wardlab.llm.text import GOLDEN, Words, gram_hashes, mix64

# Each LSH band packs the low bits of several MinHash values into one 64-bit integer.
VALUES_PER_BAND = 5
VALUE_BITS = 12
BANDS_PER_ROUND = 5

SHINGLE_BATCH_SIZE = 1 << 10
COMPARED_SHINGLES = 1 << 11
PAIR_BATCH_SIZE = 1 << 13

_VALUE_MASK = np.uint64((1 << VALUE_BITS) - 1)
_VALUE_SHIFTS = np.arange(VALUES_PER_BAND, dtype=np.uint64) * VALUE_BITS
_LOW_BITS = np.bitwise_or.reduce(_VALUE_MASK >> 1 << _VALUE_SHIFTS)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit word n-gram hashes. A text with 1 to n words yields one shingle."""
    words = Words.of(texts)
    counts, padding = words.counts, shingle_size - 1
    starts = words.offsets[:-1] + padding * np.arange(len(counts))
    padded = np.zeros(counts.sum() + padding * len(counts), np.uint64)
    padded[concat_ranges(starts, counts)] = words.hashes()
    ngram_hashes = gram_hashes(padded, shingle_size)
    ends = starts + np.maximum(counts - padding, counts > 0)
    sorted_shingles = (
        np.sort(ngram_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [
        np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
        for shingles in sorted_shingles
    ]


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitmasks of the shingles that occur more than once."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    sizes = np.zeros(len(left), np.int64)
    for offset in range(0, len(doc_freqs), COMPARED_SHINGLES):
        entries = slice(*np.searchsorted(columns, [offset, offset + COMPARED_SHINGLES]))
        membership = np.zeros((len(sets), COMPARED_SHINGLES), bool)
        membership[rows[entries], columns[entries] - offset] = True
        masks = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(left), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            sizes[batch] += np.bitwise_count(
                masks[left[batch]] & masks[right[batch]]
            ).sum(axis=1, dtype=np.int64)
    return sizes


def count_band_mismatches(band_xor: np.ndarray) -> np.ndarray:
    """Count the values that differ between two bands, given their XOR. Any set bit carries into its value's top bit."""
    return np.bitwise_count(
        (((band_xor & _LOW_BITS) + _LOW_BITS) | band_xor) & ~_LOW_BITS
    )


def posterior_above_threshold(threshold: float, n_compared: int) -> np.ndarray:
    """Return P(similarity >= threshold) for each match count from 0 to `n_compared`, under a uniform prior.

    The posterior is Beta(m + 1, n - m + 1), whose upper tail equals P(Binomial(n + 1, threshold) <= m).
    """
    matches = np.arange(n_compared + 1)
    trials = n_compared + 1
    log_binom = np.append(0, np.cumsum(np.log((trials - matches[:-1]) / matches[1:])))
    return np.cumsum(
        np.exp(
            log_binom
            + matches * math.log(threshold)
            + (trials - matches) * math.log1p(-threshold)
        )
    )


@dataclass(frozen=True)
class BayesianMinHash:
    """MinHash with Bayesian candidate pruning, based on Satuluri and Parthasarathy (2012).

    Truncating hash values to their low bits allows collisions. These can retain an extra pair, but never drop one.
    """

    multipliers: np.ndarray
    least_agreeing: tuple[int, ...]

    @classmethod
    def design(cls, threshold: float, tolerance: float) -> "BayesianMinHash":
        """Configure enough bands that a pair at the threshold matches in none with probability below `tolerance`."""
        if not (0 < threshold < 1 and 0 < tolerance < 1):
            raise ValueError(
                "threshold and tolerance must lie strictly between 0 and 1"
            )
        n_rounds = math.ceil(
            math.log(tolerance)
            / math.log1p(-(threshold**VALUES_PER_BAND))
            / BANDS_PER_ROUND
        )
        n_hashes = [
            round_num * BANDS_PER_ROUND * VALUES_PER_BAND
            for round_num in range(1, n_rounds + 1)
        ]
        multipliers = (
            mix64(np.arange(1, n_hashes[-1] + 1, dtype=np.uint64) * GOLDEN).astype(
                np.uint32
            )
            | 1
        )
        cutoffs = (
            min(
                int(
                    np.searchsorted(posterior_above_threshold(threshold, n), tolerance)
                ),
                n,
            )
            for n in n_hashes
        )
        return cls(multipliers, tuple(cutoffs))

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set as one row of packed bands."""
        min_hashes = np.full(
            (len(sets), len(self.multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    row, np.multiply.outer(self.multipliers, batch).min(axis=1), out=row
                )
        values = (min_hashes & _VALUE_MASK).reshape(len(sets), -1, VALUES_PER_BAND)
        return np.bitwise_or.reduce(values << _VALUE_SHIFTS, axis=2).view(np.int64)

    def prune(
        self,
        signatures: np.ndarray,
        bucket_bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose posterior stays above the tolerance in every comparison round.

        `bucket_bands` holds the index of the band each row was bucketed by. Pairs that also match in an earlier band
        are handled by that band and dropped here to avoid duplicates.
        """
        n_matches = np.zeros(len(left), np.int32)
        for band, values in enumerate(signatures.view(np.uint64).T):
            band_xor = values[left] ^ values[right]
            n_matches += VALUES_PER_BAND - count_band_mismatches(band_xor)
            keep_mask = (band_xor != 0) | (bucket_bands[left] <= band)
            if band % BANDS_PER_ROUND == BANDS_PER_ROUND - 1:
                keep_mask &= n_matches >= self.least_agreeing[band // BANDS_PER_ROUND]
            if not keep_mask.all():
                left = left[keep_mask]
                right = right[keep_mask]
                n_matches = n_matches[keep_mask]
        return left, right
