"""Extract word n-grams as byte strings, processing text of any length in chunks of bounded size."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

CHUNK_BYTES = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")


class WordChunk(NamedTuple):
    """A chunk of consecutive words, plus the preceding words needed for n-grams that cross the chunk boundary."""

    before: list[bytes]
    words: list[bytes]

    def grams(self, n: int) -> list[bytes]:
        """Return the n-grams that end in this chunk, with their words joined by single spaces."""
        if n == 1:
            return self.words
        words = self.before[1 - n :] + self.words
        return list(map(b" ".join, zip(*(words[offset:] for offset in range(n)))))


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_word_chunks(
    text: bytes, max_ngram_size: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[WordChunk]:
    """Split on ASCII whitespace and yield chunks of about `chunk_bytes`. Every n-gram ends in exactly one chunk."""
    start, overlap = 0, []
    while start < len(text):
        delimiter = _WHITE_SPACE.search(text, start + chunk_bytes)
        end = delimiter.end() if delimiter else len(text)
        words = text[start:end].split()
        yield WordChunk(overlap, words)
        start = end
        overlap = (overlap + words[-max_ngram_size:])[-max_ngram_size:]
