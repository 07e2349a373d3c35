"""Vectorized tokenization and hashing for a block of texts stored in one byte array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlab.llm.blocks import sizes_to_offsets, concat_ranges, find_true_runs

SPACE = 0x20
PADDING = b" " * 8

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Translation table that keeps ASCII alphanumerics and non-ASCII bytes, lowercases A-Z and maps the rest to spaces.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def gram_hashes(values: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of `size` values spaced `step` apart."""
    n_grams = max(len(values) - (size - 1) * step, 0)
    hashes = np.zeros(n_grams, np.uint64)
    for shift in range(0, size * step, step):
        hashes += values[shift : shift + n_grams]
        hashes *= GOLDEN
    return mix64(hashes)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the first minimum in each sliding window of `width` hashes, comparing the top 32 bits."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return (minima & _LOW_32_MASK).view(np.int64)


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the slices between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one byte array, each padded with trailing spaces. Nulls are treated as empty."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        return cls(
            np.frombuffer(PADDING.join([*values, b""]), np.uint8),
            sizes_to_offsets(sizes + len(PADDING))[:-1],
            sizes,
        )

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8),
            self.starts,
            self.sizes,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def octets(self) -> np.ndarray:
        """Return a view of every 8-byte sliding window as a little-endian uint64."""
        return np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)

    def heads(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each span, packed into a uint64."""
        return self.octets()[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span. Spans must be non-empty."""
        n_chunks = (sizes + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        chunks = self.heads(
            np.repeat(starts, n_chunks) + chunk_offsets,
            np.repeat(sizes, n_chunks) - chunk_offsets,
        )
        prefix_sums = np.cumsum(mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN))
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each span. Spans may overlap."""
        data, ends = self.data.tobytes(), starts + sizes
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


@dataclass(frozen=True)
class Words:
    """Words in a block of texts, as spans of the lowercased bytes. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        normalized = Texts.of(texts).translated(WORD_BYTES)
        starts, ends = find_true_runs(normalized.data != SPACE)
        return cls(
            normalized,
            starts,
            ends,
            np.append(np.searchsorted(starts, normalized.starts), len(starts)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends - self.starts)

    def values(self) -> pa.LargeBinaryArray:
        return split_bytes(
            self.texts.data[self.texts.data != SPACE],
            sizes_to_offsets(self.ends - self.starts),
        )
