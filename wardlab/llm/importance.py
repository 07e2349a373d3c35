"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are represented by hashed word n-gram counts. A bucket's *gain* is the log ratio of its target frequency
to its source frequency, and a document's *weight* is the mean gain of its n-grams. Sampling selects the highest
weights after adding Gumbel noise. Gains, weights and noise are fixed-point integers (thousandths), so results do not
depend on summation order.

Texts are scanned twice, for counting and weighting, and are never shuffled. The driver collects one count per bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from wardlab.llm.blocks import (
    Batches,
    to_struct_array,
    sizes_to_offsets,
    make_text_udf,
    rebatch_by_text_size,
)
from wardlab.llm.documents import document_key, pack_keyed_rows, text_or_empty
from wardlab.llm.gram_table import NGramHashTable
from wardlab.llm.storage import stage
from wardlab.llm.text import WORD_BYTES
from wardlab.llm.word_grams import iter_word_chunks, utf8_texts
from wardlab.plans.ordering import with_row_number
from wardlab.plans.parallel import run_concurrently
from wardlab.plans.storage import measure

MAX_BUCKETS = 1 << 22
SAMPLE_PERCENT = 25
MIN_WORDS = 20
SEED = 7

# Scale factor for representing gains, weights and noise as integers.
FIXED_POINT_SCALE = 1000

# Number of n-gram occurrences to buffer before building a hash table.
BATCH_NGRAMS = 50_000


class _NGramBatch(NamedTuple):
    """Interned n-gram occurrences, with the source row index, word count and n-gram count of each text chunk."""

    table: NGramHashTable
    rows: np.ndarray
    n_words: np.ndarray
    n_grams: np.ndarray


@dataclass(frozen=True)
class HashedNGramFeaturizer:
    """Extracts all n-grams of 1 to `longest` words and buckets them by CRC-32 modulo `n_buckets`.

    Words consist of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Every occurrence is counted.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word, and between 1 and {MAX_BUCKETS} buckets"
            )

    def _batches(self, texts: pa.Array) -> Iterator[_NGramBatch]:
        grams, chunk_stats = [], []
        for row, text in enumerate(utf8_texts(texts)):
            for chunk in iter_word_chunks(text.translate(WORD_BYTES), self.longest):
                n_before = len(grams)
                for size in range(1, self.longest + 1):
                    grams += chunk.grams(size)
                chunk_stats.append((row, len(chunk.words), len(grams) - n_before))
                if len(grams) >= BATCH_NGRAMS:
                    yield _NGramBatch(
                        NGramHashTable.intern(grams, self.n_buckets),
                        *np.transpose(chunk_stats),
                    )
                    grams, chunk_stats = [], []
        if grams:
            yield _NGramBatch(
                NGramHashTable.intern(grams, self.n_buckets), *np.transpose(chunk_stats)
            )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-gram occurrences per bucket across all documents."""

        def count_partition(batches: Batches) -> Batches:
            totals = np.zeros(self.n_buckets, np.int64)
            for block in rebatch_by_text_size(batches):
                for batch in self._batches(block["text"]):
                    batch.table.add_counts_to(totals)
            yield pa.record_batch(
                {"bucket": np.arange(self.n_buckets), "n": totals}
            ).filter(totals > 0)

        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        summed = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, int)
        counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
        return counts

    def weigh(self, text: Column, gains: np.ndarray) -> Column:
        """Return a struct of `n_words`, `n_features` and `weight` (mean gain rounded down, or 0 with no features)."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            n_words, n_features, total_gains = sums = np.zeros(
                (3, len(texts)), np.int64
            )
            for batch in self._batches(texts):
                chunk_gains = np.diff(
                    sizes_to_offsets(batch.table.gather(gains))[
                        sizes_to_offsets(batch.n_grams)
                    ]
                )
                np.add.at(
                    sums.T,
                    batch.rows,
                    np.column_stack([batch.n_words, batch.n_grams, chunk_gains]),
                )
            return to_struct_array(
                n_words=n_words,
                n_features=n_features,
                weight=total_gains // np.maximum(n_features, 1),
            )

        return make_text_udf(
            compute_weights, "n_words long, n_features long, weight long"
        )(text)


@dataclass(frozen=True)
class ImportanceModel:
    """A featurizer and the fitted gain for each of its buckets."""

    features: HashedNGramFeaturizer
    gains: np.ndarray


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    featurizer: HashedNGramFeaturizer = HashedNGramFeaturizer(),
) -> ImportanceModel:
    """Fit per-bucket log frequency ratios of `target` to `docs`, using all rows and add-one smoothing.

    Null texts have no features, duplicate rows are each counted, and an empty table yields a uniform distribution.
    """
    source_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: featurizer.count(docs) + 1,
        lambda: featurizer.count(target) + 1,
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        featurizer,
        np.array(
            [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
            np.int32,
        ),
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


def _score_and_rank(
    docs: DataFrame, model: ImportanceModel, percent: int, min_words: int, seed: int
) -> DataFrame:
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    weights = model.features.weigh(text_or_empty(), model.gains)
    weighted = docs.select(
        "doc_id", document_key().alias("doc_key"), weights.alias("own")
    )
    score = col("own.weight") + _gumbel_noise(seed)
    scored = stage(
        weighted.select("doc_key", "doc_id", "own.*", score.alias("score")),
        "importance-scores",
    )
    is_eligible = col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    sort_keys = [when(is_eligible, col("score")).desc_nulls_last(), "doc_key"]
    ranked = with_row_number(scored, sort_keys, "rank").rows
    return ranked.withColumn("rank", when(col("rank") < sample_size, col("rank") + 1))


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` (null if not sampled) for each row.

    The score is the weight plus noise derived from the SHA-256 of `<seed>:<doc_id>`, so sampling is deterministic. Of
    the rows with at least `min_words` words, the top `percent`% (rounded down) are sampled, in descending score order.

    Null and empty texts have no features and a weight of 0. Long texts are processed in chunks, never truncated. Ties
    are broken by smallest id (nulls last), then by text hash. A null id is treated as empty when computing the noise.
    Duplicate rows get consecutive ranks. Other columns are ignored, and empty input produces empty output.
    """
    return _score_and_rank(docs, model, percent, min_words, seed).drop("doc_key")


def sample_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows that `rank_by_importance` samples, preserving all input columns.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_keys = measure(
        _score_and_rank(docs, model, percent, min_words, seed)
        .filter("rank IS NOT NULL")
        .select("doc_key")
    )
    return (
        pack_keyed_rows(docs)
        .join(sampled_keys.lookup("doc_key"), "doc_key", "left_semi")
        .select("row.*")
    )
