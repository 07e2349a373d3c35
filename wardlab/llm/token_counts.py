"""Token counting backed by a Parquet cache on shared storage, so each distinct text is tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from wardlab.functions.batches import list_sizes
from wardlab.functions.text import with_pushdown_barrier
from wardlab.llm.blocks import (
    Batches,
    BroadcastValue,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from wardlab.llm.documents import text_or_empty
from wardlab.llm.storage import WRITE_SETTINGS, settings, stage
from wardlab.llm.tokenizer import TokenizerFile, encode_each, split_words
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import glob_paths

COUNT_BYTES = 4 << 20
REMEMBERED_BYTES = 8 << 20

# Bloom filter of cache misses: the maximum number of 64-bit cells, and the number of bits a digest sets in its cell.
FILTER_CELLS, FILTER_BITS = 1 << 20, 4

_CACHE_SCHEMA = "digest binary, n_tokens long"


def bloom_filter_misses(contents: DataFrame, cache_misses: DataFrame) -> DataFrame:
    """Filter `contents` to rows whose `digest` may be in `cache_misses`, without shuffling `contents`.

    The misses are broadcast as a Bloom filter of bounded size, so the false positive rate grows with their number: it
    is about one in thirty at eight million misses, and most rows pass beyond forty million.
    """
    cell = pmod(xxhash64("digest"), FILTER_CELLS)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, digest) & 63)" for seed in range(FILTER_BITS)
        )
    )
    bloom_filter = cache_misses.groupBy(cell.alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (cell == col("cell")) & (col("bits").bitwiseAND(mask) == mask)
    return contents.withColumn("digest", with_pushdown_barrier(col("digest"))).join(
        broadcast(bloom_filter), might_contain, "semi"
    )


class _TokenCounter:
    """Counts tokens within a single task, using a bounded cache of per-word counts."""

    def __init__(self, tokenizer_file: TokenizerFile, by_word: bool):
        self.tokenizer = tokenizer_file.load()
        self.by_word = by_word
        self.words = pa.array([], pa.large_binary())
        self.counts = np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self.by_word:
            return list_sizes(encode_each(self.tokenizer, texts)).astype(np.int64)
        words, offsets = split_words(texts)
        n_cached = len(self.words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self.words, words]))
        counts = np.append(
            self.counts,
            list_sizes(encode_each(self.tokenizer, dict_encoded.dictionary[n_cached:])),
        )
        if dict_encoded.dictionary.nbytes <= REMEMBERED_BYTES:
            self.words, self.counts = dict_encoded.dictionary, counts
        return np.diff(
            sizes_to_offsets(counts[np.asarray(dict_encoded.indices)[n_cached:]])[
                offsets
            ]
        )


class TokenCountCache:
    """Token counts keyed by content digest, stored in one subdirectory of `cache_dir` per tokenizer version.

    The cache is append-only. An interrupted run can leave duplicate entries, which do not affect the results.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self.spark, self.tokenizer = spark, tokenizer
        self.path = f"{cache_dir}/tokenizer={tokenizer.version()}"

    def stored(self) -> DataFrame:
        """Return the `digest` and `n_tokens` of all cache entries for this tokenizer."""
        if not glob_paths(self.spark, self.path):
            return create_literal_df(self.spark, _CACHE_SCHEMA)
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self.path)

    def count_tokens(
        self, docs: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return each input row's `doc_id` with the `n_bytes` and `n_tokens` of its content.

        The content is the text after the optional `normalise`, with null treated as empty. No special tokens are added
        and nothing is truncated. Only distinct contents missing from the cache are tokenized, and their counts are
        appended to it. IDs are not used as keys, so they may be null or duplicated.
        Texts of any length are processed in full, other columns are ignored, and empty input returns no rows.
        """
        content = (
            coalesce(normalise(text_or_empty()), lit(""))
            if normalise
            else text_or_empty()
        )
        contents = docs.select("doc_id", content.alias("text")).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        digests = stage(contents.select("doc_id", n_bytes, "digest"), "content-digests")
        misses = stage(
            digests.select("digest")
            .distinct()
            .join(self.stored(), "digest", "left_anti"),
            "cache-misses",
        )
        if not misses.isEmpty():
            texts = contents.select("digest", "text")
            if glob_paths(self.spark, self.path):
                texts = bloom_filter_misses(texts, misses)
            self._append(
                texts.dropDuplicates(["digest"]).join(misses, "digest", "semi")
            )
        cached_counts = (
            self.stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
        )
        token_counts = stage(
            cached_counts.join(digests.select("digest").distinct(), "digest", "semi"),
            "token-counts",
        )
        return digests.join(token_counts, "digest", "left").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _append(self, uncached_texts: DataFrame) -> None:
        broadcast_tokenizer = BroadcastValue(self.spark, self.tokenizer)
        by_word = self.tokenizer.encodes_by_word()

        def count_partition_tokens(batches: Batches) -> Batches:
            counter = None
            for batch in rebatch_by_text_size(batches, COUNT_BYTES):
                counter = counter or _TokenCounter(broadcast_tokenizer.value, by_word)
                yield pa.record_batch(
                    {
                        "digest": batch["digest"],
                        "n_tokens": counter.count(batch["text"]),
                    }
                )

        with settings(self.spark, WRITE_SETTINGS):
            uncached_texts.mapInArrow(count_partition_tokens, _CACHE_SCHEMA).write.mode(
                "append"
            ).parquet(self.path)
