"""Tokenization and feature extraction for the secret tagger: token shape, context and file type."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlab.llm.blocks import concat_ranges, run_offsets
from wardlab.llm.text import GOLDEN, SPACE, Texts

TEMPLATE_BITS = 16
CONTEXT_WINDOW = 4

# Each feature template is (token property, offset from the token being tagged).
TEMPLATES = (
    ("section", 0),
    ("classes", 0),
    ("shape", 0),
    ("shape_in_file", 0),
    ("prefix", 0),
    ("between", 0),
    ("after_cue", 0),
    ("classes_by_cue", 0),
    ("shape", -1),
    ("shape", 1),
    ("opening", -2),
    ("word", -2),
    ("word", -1),
    ("word", 1),
    ("ending", -3),
    ("ending", -2),
)
N_FEATURES = len(TEMPLATES) << TEMPLATE_BITS

# Minimum ratio of assignment operators or newlines to tokens for a file to count as config-like.
CONFIG_FILE_THRESHOLD = 0.12

# Suffixes of credential names that act as cues, and the maximum distance in tokens at which a cue applies.
CUE_SUFFIXES = (
    b"word",
    b"sswd",
    b"pwd",
    b"pass",
    b"rase",
    b"cret",
    b"oken",
    b"key",
    b"tial",
    b"auth",
    b"arer",
    b"asic",
)
MAX_CUE_DISTANCE = 6

_LOWER, _UPPER, _DIGIT, _SYMBOL, _NOT_ASCII, _NOT_HEX = (1 << bit for bit in range(6))
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 4, 7, 11, 15, 19, 27, 35, 47, 63], np.arange(65)
).astype(np.int32)


def _token_kind(byte: int) -> int:
    """Return a byte's kind. A token is a run of one kind: word and base64 characters, or the same punctuation mark."""
    if byte > 0x7F or chr(byte).isalnum() or chr(byte) in "_-+/":
        return ord("a")
    return max(byte, SPACE)


def _character_class(byte: int) -> int:
    char = chr(byte)
    if byte > 0x7F:
        return _NOT_ASCII
    if char.isalpha():
        return (_LOWER if char.islower() else _UPPER) | _NOT_HEX * (char.lower() > "f")
    return _DIGIT if char.isdigit() else _SYMBOL


_TOKEN_KINDS = bytes(map(_token_kind, range(256)))
_CHARACTER_CLASSES = bytes(map(_character_class, range(256)))
_LOWER_CASE = bytes(range(256)).lower()


def _hash_features(values: np.ndarray) -> np.ndarray:
    return values * GOLDEN >> (64 - TEMPLATE_BITS)


def _token_shapes(
    texts: Texts, bounds: np.ndarray, token_runs: np.ndarray
) -> np.ndarray:
    """Bit-pack each token's character classes, length bucket, class switch rate and adjacency to the previous token."""
    classes = texts.translated(_CHARACTER_CLASSES).data
    lengths = np.diff(bounds)[token_runs]
    base_classes = classes & (_NOT_HEX - 1)
    switches = np.cumsum(
        np.append(False, base_classes[1:] != base_classes[:-1]), dtype=np.int32
    )
    switch_rate = np.minimum(
        (switches[bounds[token_runs + 1] - 1] - switches[bounds[token_runs]])
        * 6
        // lengths,
        3,
    )
    class_mask = np.bitwise_or.reduceat(classes, bounds[:-1])[token_runs]
    is_adjacent = np.diff(token_runs, prepend=-2) == 1
    return (
        class_mask
        | _LENGTH_CLASSES.take(lengths, mode="clip") << 6
        | switch_rate << 10
        | is_adjacent << 12
    )


def _classify_files(texts: Texts, n_tokens: np.ndarray) -> np.ndarray:
    def is_frequent(mask: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            texts.owners(np.flatnonzero(mask)), minlength=len(n_tokens)
        )
        return counts >= CONFIG_FILE_THRESHOLD * n_tokens

    return is_frequent(
        (texts.data == ord("=")) | (texts.data == ord(":"))
    ) + 2 * is_frequent(texts.data == ord("\n"))


def _token_boundaries(texts: Texts, kinds: np.ndarray) -> np.ndarray:
    """Return the offsets of same-kind runs, also splitting after a `-p` option, which may have a password attached."""
    dashes = np.flatnonzero(texts.data[:-1] == ord("-"))
    options = dashes[
        (texts.data[dashes - 1] == SPACE) & (texts.data[dashes + 1] == ord("p"))
    ]
    adjusted_kinds = kinds.copy()
    adjusted_kinds[options] = adjusted_kinds[options + 1] = ord("-")
    return run_offsets(adjusted_kinds)


def _last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or -1 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))


def _in_private_key(words: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Flag tokens from the word 'private' onward in an ASCII-armored block, as used by PEM and OpenPGP."""
    is_begin, is_end, is_private = (
        words == int.from_bytes(word, "little")
        for word in (b"-----beg", b"-----end", b"private")
    )
    return (_last_marked_indices(is_private) > _last_marked_indices(is_begin)) & (
        _last_marked_indices(is_begin) >= _last_marked_indices(is_end | is_first)
    )


def _cue_distances(
    lowered: Texts, starts: np.ndarray, ends: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return each token's distance to the previous cue on its line, or 0 if none is within `MAX_CUE_DISTANCE`.

    A cue is a credential name, a `-p` option or the username in a URL.
    """
    is_url_user = (lowered.heads(starts, 2) == int.from_bytes(b"//")) & (
        lowered.data[ends] == ord(":")
    )
    is_cue = is_url_user | (
        lowered.heads(starts, ends - starts) == int.from_bytes(b"-p", "little")
    )
    for length in {len(suffix) for suffix in CUE_SUFFIXES}:
        suffixes = [
            int.from_bytes(suffix, "little")
            for suffix in CUE_SUFFIXES
            if len(suffix) == length
        ]
        suffix_starts = np.maximum(starts, ends - length)
        is_cue |= np.isin(
            lowered.heads(suffix_starts, ends - suffix_starts),
            np.array(suffixes, np.uint64),
        )
    is_line_start = np.append(is_first, False)
    is_line_start[
        np.searchsorted(starts, np.flatnonzero(lowered.data == ord("\n")))
    ] = True
    prev_cues = np.append(-1, _last_marked_indices(is_cue))[:-1]
    distances = np.arange(len(starts)) - prev_cues
    return distances * (
        (prev_cues >= _last_marked_indices(is_line_start[:-1]))
        & (distances <= MAX_CUE_DISTANCE)
    )


@dataclass(frozen=True)
class Tokens:
    """Token byte spans and features for a batch of texts, flattened into one sequence with padding between texts."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    features: list[np.ndarray]

    @classmethod
    def of(cls, strings: pa.Array) -> "Tokens":
        texts = Texts.of(strings)
        kinds = texts.translated(_TOKEN_KINDS).data
        lowered = texts.translated(_LOWER_CASE)
        bounds = _token_boundaries(texts, kinds)
        token_runs = np.flatnonzero(kinds[bounds[:-1]] != SPACE)
        starts = bounds[token_runs]
        ends = bounds[token_runs + 1]
        offsets = np.searchsorted(starts, texts.starts)
        n_tokens = np.diff(offsets, append=len(starts))
        seq_length = len(starts) + CONTEXT_WINDOW * len(offsets)
        positions = concat_ranges(
            offsets + CONTEXT_WINDOW * np.arange(1, len(offsets) + 1), n_tokens
        )

        def pad(values: np.ndarray) -> np.ndarray:
            padded = np.zeros(seq_length + 2 * CONTEXT_WINDOW, np.int64)
            padded[positions] = values
            return padded

        def shift(padded: np.ndarray, offset: int = 0) -> np.ndarray:
            return padded[CONTEXT_WINDOW + offset :][:seq_length]

        shapes = _token_shapes(texts, bounds, token_runs)
        words = lowered.heads(starts, ends - starts)
        suffix_starts = np.maximum(starts, ends - 3)
        is_first = np.diff(positions, prepend=0) > 1
        kinds_u16 = kinds.astype(np.uint16)
        classes = shapes & (_NOT_HEX - 1)
        cue_distances = _cue_distances(lowered, starts, ends, is_first)
        properties = {
            "section": pad(_in_private_key(words, is_first)),
            "classes": pad(classes),
            "between": pad(kinds_u16[starts - 1] << 8 | kinds_u16[ends]),
            "after_cue": pad(cue_distances),
            "classes_by_cue": pad(
                classes << 2 | (ends - starts > 6) << 1 | (cue_distances > 0)
            ),
            "opening": pad(words & 0xFFFF),
            "shape": pad(shapes),
            "shape_in_file": pad(
                shapes | np.repeat(_classify_files(texts, n_tokens), n_tokens) << 13
            ),
            "word": pad(_hash_features(words)),
            "prefix": pad(_hash_features(words & 0xFFFFFFFF)),
            "ending": pad(
                _hash_features(lowered.heads(suffix_starts, ends - suffix_starts))
            ),
        }
        features = [
            shift(properties[name], offset) + (index << TEMPLATE_BITS)
            for index, (name, offset) in enumerate(TEMPLATES)
        ]
        return cls(texts, shift(pad(starts)), shift(pad(ends)), features)

    @property
    def is_token(self) -> np.ndarray:
        return self.ends > 0
