"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of token pieces.

Each distinct word is encoded once, and its token ids are joined back to its occurrences. To avoid skew from hot keys,
the most frequent words are broadcast, up to a fixed size limit, and only the remaining words use a shuffle join.
The piece table is only as large as the vocabulary, so it is broadcast and joined with the ids within each task.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    floor,
    log2,
    octet_length,
    sha2,
    size,
    struct,
)
from tokenizers.pre_tokenizers import ByteLevel

from wardlab.functions.batches import list_sizes, flatten_lists
from wardlab.llm.blocks import (
    Batches,
    BroadcastValue,
    as_lists,
    slice_by_size,
    sizes_to_offsets,
    make_text_udf,
    releasing,
    rebatch_by_text_size,
)
from wardlab.llm.columns import coalesce_to_empty_array
from wardlab.llm.documents import COMPACT_KEY, select_compact_keyed_texts, text_or_empty
from wardlab.llm.storage import stage
from wardlab.llm.text import split_bytes
from wardlab.llm.tokenizer import TokenizerFile, encode_each, split_words

COMMON_WORD_BYTES = 16 << 20
SPLIT_BYTES = 2 << 20
JOINED_IDS = 1 << 18

_SIZE_BYTES = 4


def build_word_table(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct `word` in the corpus as UTF-8 bytes, with its count `n` and token `ids`."""
    if not tokenizer.encodes_by_word():
        raise ValueError("this tokenizer's tokens may cross word boundaries")
    tokenizer_bc = BroadcastValue(docs.sparkSession, tokenizer)

    def count_words(batches: Batches) -> Batches:
        for block in rebatch_by_text_size(batches, SPLIT_BYTES):
            words, counts = pc.value_counts(split_words(block["text"])[0]).flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "n": counts})

    def encode_words(batches: Batches) -> Batches:
        loaded_tokenizer = None
        for batch in batches:
            loaded_tokenizer = loaded_tokenizer or tokenizer_bc.value.load()
            yield batch.append_column(
                "ids", encode_each(loaded_tokenizer, batch["word"])
            )

    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        releasing(count_words), "word binary, n long"
    )
    words_df = counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    return stage(
        words_df.mapInArrow(
            releasing(encode_words), "word binary, n long, ids array<int>"
        ),
        "word-table",
    )


@dataclass(frozen=True)
class _CommonWords:
    """Token id lookup table for all words that occur at least `least_count` times."""

    least_count: int
    words: pa.Array
    ids: pa.ListArray

    @classmethod
    def of(cls, words_df: DataFrame) -> "_CommonWords":
        """Collect the top frequency buckets that fit entirely in `COMMON_WORD_BYTES`. There are at most 256 buckets."""
        buckets_df = words_df.groupBy(floor(4 * log2("n"))).agg(
            F.max("n"), F.sum(octet_length("word") + 4 * size("ids") + 12)
        )
        min_count, remaining_bytes = 1, COMMON_WORD_BYTES
        for _, max_count, n_bytes in sorted(buckets_df.collect(), reverse=True):
            if (remaining_bytes := remaining_bytes - n_bytes) < 0:
                min_count = max_count + 1
                break
        rows = words_df.filter(col("n") >= min_count).select("word", "ids").toArrow()
        return cls(
            min_count,
            rows["word"].cast(pa.large_binary()).combine_chunks(),
            rows["ids"].combine_chunks(),
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index in this table, or -1 if it is missing."""
        return np.array(pc.index_in(words, self.words).fill_null(-1))


def _rare_word_ids(
    texts: DataFrame, rare_words: DataFrame, common_bc: BroadcastValue
) -> DataFrame:
    """Return the `position` and `ids` of each document's words that are not in the broadcast table."""

    def extract_rare_words(batches: Batches) -> Batches:
        for block in rebatch_by_text_size(batches, SPLIT_BYTES):
            words, offsets = split_words(block["text"])
            rare = np.flatnonzero(common_bc.value.find(words) < 0)
            doc_idx = np.searchsorted(offsets, rare, "right") - 1
            cols = {
                "position": (rare - offsets[doc_idx]).astype(np.int32),
                "word": words.take(rare).cast(pa.binary()),
            }
            yield pa.record_batch(
                {name: block[name].take(doc_idx) for name in COMPACT_KEY} | cols
            )

    occurrences = texts.mapInArrow(
        releasing(extract_rare_words),
        "id long, variant long, position int, word binary",
    )
    by_doc = (
        occurrences.join(rare_words.select("word", "ids"), "word")
        .repartition(*COMPACT_KEY)
        .groupBy(*COMPACT_KEY)
    )
    return stage(
        by_doc.agg(collect_set(struct("position", "ids")).alias("rare")),
        "rare-word-ids",
    )


def _compress(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    values = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            len(text).to_bytes(_SIZE_BYTES) + codec.compress(text, asbytes=True)
            for text in values
        ]
    )


def _decompress(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    values = texts.to_pylist()
    return pa.array(
        [
            codec.decompress(
                text[_SIZE_BYTES:], int.from_bytes(text[:_SIZE_BYTES]), True
            )
            for text in values
        ]
    )


def _prepare_encoding(
    docs: DataFrame, tokenizer: TokenizerFile
) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Return the texts joined with their rare-word ids, and the partition function that maps them to `encode` rows."""
    words_df = build_word_table(docs, tokenizer)
    texts = select_compact_keyed_texts(docs)
    common_words = _CommonWords.of(words_df)
    common_bc = BroadcastValue(docs.sparkSession, common_words)
    rare_df = _rare_word_ids(
        texts, words_df.filter(col("n") < common_words.least_count), common_bc
    )

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = split_words(block["text"])
        lookup_idx, (positions, rare_ids) = (
            common_bc.value.find(words),
            block["rare"].flatten().flatten(),
        )
        flat_positions = offsets[
            np.asarray(pc.list_parent_indices(block["rare"]))
        ] + np.asarray(positions)
        lookup_idx[flat_positions] = len(common_bc.value.ids) + np.arange(
            len(flat_positions)
        )
        word_ids = pa.concat_arrays(
            [common_bc.value.ids, rare_ids.cast(common_bc.value.ids.type)]
        ).take(lookup_idx)
        ids = flatten_lists(word_ids)
        id_offsets = sizes_to_offsets(list_sizes(word_ids))[offsets]
        packed = split_bytes(ids.astype("<u4").view(np.uint8), 4 * id_offsets).cast(
            pa.binary()
        )
        id_lists = as_lists(ids, np.diff(id_offsets))
        return pa.record_batch(
            {"doc_id": block["doc_id"], "ids": id_lists, "packed_ids": packed}
        )

    def encode_partition(batches: Batches) -> Batches:
        decompressed = (
            block.drop_columns("text").append_column("text", _decompress(block["text"]))
            for block in rebatch_by_text_size(batches, SPLIT_BYTES // 3)
        )
        return map(encode_block, rebatch_by_text_size(decompressed, SPLIT_BYTES))

    # Text dominates the final shuffle. Precompressing it makes it a third smaller than with Spark's default codec.
    compressed_df = texts.withColumn(
        "text", make_text_udf(_compress, "binary")(col("text"))
    )
    joined_df = compressed_df.join(rare_df, COMPACT_KEY, "left").select(
        col("doc_id").cast("long"), "text", "rare"
    )
    return joined_df, encode_partition


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode full texts, matching the `tokenizers` library without added special tokens, truncation or padding.

    Returns one row per input row: `doc_id`, `ids` and `packed_ids` (the same ids as little-endian unsigned 32-bit
    integers). Null or empty text produces no ids. Rows with a null or duplicate `doc_id` are encoded independently.
    Texts of any length are encoded in full, other columns are ignored, and empty input produces empty output.
    """
    joined_df, encode_partition = _prepare_encoding(docs, tokenizer)
    return joined_df.mapInArrow(
        releasing(encode_partition), "doc_id long, ids array<int>, packed_ids binary"
    )


def _build_decoder_vocab(tokenizer: TokenizerFile) -> tuple[bytes, dict[int, bytes]]:
    """Return the decoder's token separator and a mapping from token id to bytes."""
    decoder = json.loads(tokenizer.content)["decoder"]
    vocabulary = tokenizer.load().get_vocab()
    if decoder is None:
        return b" ", {
            token_id: token.encode() for token, token_id in vocabulary.items()
        }
    if decoder["type"] != "ByteLevel":
        raise ValueError(f"cannot decode with a {decoder['type']} decoder")
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    non_printable = sorted(set(range(256)) - set(code_points))
    char_to_byte = {
        chr(code): code if code < 256 else non_printable[code - 256]
        for code in code_points
    }
    return b"", {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token, token_id in vocabulary.items()
    }


class _PieceTable:
    """Lookup table from token `id` to `piece`. Each piece is prefixed with the decoder's separator."""

    def __init__(self, tokenizer: TokenizerFile):
        self.separator, pieces = _build_decoder_vocab(tokenizer)
        columns = {
            "id": pa.array(list(pieces), pa.int32()),
            "piece": [self.separator + raw for raw in pieces.values()],
        }
        self.rows = pa.table(columns)

    def _join(self, id_lists: pa.ListArray) -> list[bytes]:
        ids = id_lists.flatten()
        tokens = pa.table({"id": ids, "position": np.arange(len(ids))}).join(
            self.rows, "id", use_threads=False
        )
        pieces = (
            tokens["piece"]
            .take(np.argsort(tokens["position"], stable=True))
            .fill_null(b"")
            .combine_chunks()
        )
        return pc.binary_join(as_lists(pieces, list_sizes(id_lists)), b"").to_pylist()

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        blocks = (
            self._join(id_lists[rows])
            for rows in slice_by_size(list_sizes(id_lists), JOINED_IDS)
        )
        return [
            text[len(self.separator) :].decode(errors="replace")
            for texts in blocks
            for text in texts
        ]


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Replace the `ids` column with `decoded` text, matching the `tokenizers` library with special tokens kept.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Any `decoded` column is overwritten.
    """
    pieces_bc = BroadcastValue(encoded_df.sparkSession, _PieceTable(tokenizer))

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(pieces_bc.value.decode(id_lists), pa.string())

    return encoded_df.withColumn(
        "decoded", decode_ids(coalesce_to_empty_array("ids").cast("array<int>"))
    ).drop("ids")


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode and decode in one step, returning `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256`, `packed_ids`."""
    joined_df, encode_partition = _prepare_encoding(docs, tokenizer)
    pieces_bc = BroadcastValue(docs.sparkSession, _PieceTable(tokenizer))

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in encode_partition(batches):
            yield batch.drop_columns("ids").append_column(
                "decoded", pa.array(pieces_bc.value.decode(batch["ids"]))
            )

    return joined_df.mapInArrow(
        releasing(encode_and_decode), "doc_id long, packed_ids binary, decoded string"
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )
