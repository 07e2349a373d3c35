"""BPE tokenizer loading, and text splitting at boundaries that preserve tokenization."""

import hashlib
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from wardlab.llm.blocks import sizes_to_offsets, text_slices
from wardlab.llm.text import split_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Encode in small batches: `tokenizers` encodings use several hundred bytes of memory per byte of text.
ENCODE_BYTES = 1 << 16

# Pre-tokenizer regex used by tokenizers that mark word ends and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Three-byte UTF-8 characters: whitespace; the ranges of kana, common Han and Hangul letters; and clause-ending
# punctuation in Chinese and Japanese, which are written without spaces.
_MULTIBYTE_SPACES = (
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_LETTER_RANGES = (
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_MULTIBYTE_PUNCTUATION = "、。！，：；？"

_OTHER, _BLANK, _MARK, _ALPHANUMERIC, _BAR, _LEAD = range(6)


def _byte_kind(byte: int) -> int:
    if byte > 0x7F:
        # Exclude 0xC2, the only lead byte that can start a two-byte whitespace character.
        return _LEAD if 0xC3 <= byte <= 0xDF else _OTHER
    if chr(byte) in " \n":
        return _BLANK
    if chr(byte).isalnum():
        return _ALPHANUMERIC
    if chr(byte) == "|":
        return _BAR
    return _MARK if chr(byte).isprintable() else _OTHER


_BYTE_KINDS = bytes(map(_byte_kind, range(256)))


def _boundaries_after_multibyte(data: np.ndarray, byte_kinds: np.ndarray) -> np.ndarray:
    """Return the offsets of word boundaries that follow a three- or four-byte UTF-8 character."""
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third = (
        data[starts + offset].astype(np.int32) for offset in range(3)
    )
    codepoints = np.where(
        first < 0xF0, (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F, 0
    )
    ends = starts + 3 + (first >= 0xF0)
    before_punct = byte_kinds[ends] == _MARK
    before_punct[:-1] |= (starts[1:] == ends[:-1]) & np.isin(
        codepoints[1:], list(map(ord, _MULTIBYTE_PUNCTUATION))
    )
    is_letter = np.logical_or.reduce(
        [(lo <= codepoints) & (codepoints <= hi) for lo, hi in _MULTIBYTE_LETTER_RANGES]
    )
    return ends[
        ((byte_kinds[ends] == _BLANK) & ~np.isin(codepoints, _MULTIBYTE_SPACES))
        | (is_letter & before_punct)
    ]


def split_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words that can be encoded independently. Text `i` has the words `offsets[i] .. offsets[i + 1]`.

    Each word keeps its leading whitespace. Texts are split before a space or newline that follows a visible character,
    and before punctuation that follows an ASCII or East Asian letter or an ASCII digit, except for the `|` used in
    special tokens. Finer splits are left to the tokenizer, so the result depends only on its own Unicode tables.
    """
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(text_bytes)
    text_offsets = sizes_to_offsets(np.fromiter(map(len, text_bytes), np.int64))
    padded_kinds = np.frombuffer(
        bytes(2) + data.translate(_BYTE_KINDS) + bytes(1), np.uint8
    )
    kind = padded_kinds[2:]
    prev_kind = padded_kinds[1:-1]
    prev2_kind = padded_kinds[:-2]
    after_visible = ((prev_kind >= _MARK) & (prev_kind <= _BAR)) | (prev2_kind == _LEAD)
    is_boundary = ((kind == _BLANK) & after_visible) | (
        (kind == _MARK) & (prev_kind == _ALPHANUMERIC)
    )
    is_boundary[text_offsets] = is_boundary[
        _boundaries_after_multibyte(np.frombuffer(data, np.uint8), kind)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(np.frombuffer(data, np.uint8), boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def encode_each(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token IDs of each text, without adding special tokens."""
    token_ids = [pa.array([], pa.list_(pa.int32()))]
    for row_slice in text_slices(texts, ENCODE_BYTES):
        strings = (
            texts[row_slice]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        token_ids.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(token_ids)


def _get_component_steps(component: dict | None, field: str) -> list[dict]:
    return [] if component is None else component.get(field, [component])


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` JSON file, sent to executors so they do not need access to the file itself."""

    content: str

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "TokenizerFile":
        """Read `filename` from a directory on the submitting machine, defaulting to `TOKENIZER_DIR`."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
                encoding="utf-8"
            )
        )

    def version(self) -> str:
        """Return a hash of the file contents and library version, which together determine the tokenization."""
        return hashlib.sha256(
            f"{tokenizers.__version__}\n{self.content}".encode()
        ).hexdigest()

    def load(self) -> tokenizers.Tokenizer:
        """Load without truncation or padding. Single-threaded by default, since Spark runs a task on every core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encodes_by_word(self) -> bool:
        """Return whether encoding each word from `split_words` is known to match encoding the full text."""
        config = json.loads(self.content)
        pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        word_split = {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        byte_steps = [
            step
            for step in pre_tokenizers
            if step["type"] == "ByteLevel" and not step["add_prefix_space"]
        ]
        has_compatible_splits = len(byte_steps) == 1 and (
            pre_tokenizers == [word_split, *byte_steps]
            or (pre_tokenizers == byte_steps and byte_steps[0]["use_regex"])
        )
        added_tokens = config["added_tokens"]
        added_words, _ = split_words(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
        return (
            has_compatible_splits
            and all(
                step in _LOCAL_NORMALIZERS
                for step in _get_component_steps(config["normalizer"], "normalizers")
            )
            and len(added_words) == len(added_tokens)
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        )
