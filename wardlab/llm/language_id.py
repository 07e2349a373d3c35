"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. For each bit, a naive Bayes classifier on hashed byte n-grams separates the languages
with +1 from those with -1. The predicted language is the one whose codeword minimizes the loss against the classifiers'
margins, with each bit weighted by its accuracy for that language (Escalera, Pujol and Radeva, 2010).

Even the nearest codeword can be a poor match. Texts in languages not seen in training are detected by their low
*profile coverage* (`familiarity`): the fraction of their n-grams that are common in the predicted language.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, pmod, xxhash64

from wardlab.functions.batches import log_softmax
from wardlab.llm.blocks import (
    Batches,
    BroadcastValue,
    to_struct_array,
    make_text_udf,
    releasing,
    rebatch_by_text_size,
)
from wardlab.llm.documents import text_or_empty
from wardlab.llm.storage import stage, stage_with_metric
from wardlab.llm.text import SPACE
from wardlab.plans.ordering import get_top_k_per_group
from wardlab.plans.parallel import repartition_small_scan
from wardlab.plans.passes import sum_partitions

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
MIN_MARGIN = 0.25
MIN_PROFILE_COVERAGE = 0.65

# A language's profile holds its most frequent n-grams, enough to cover this fraction of all occurrences.
PROFILE_SHARE = 0.9

# Smooth profile coverage with this pseudocount of typical n-grams, so that a few rare words do not dominate it.
PRIOR_NGRAMS = 60

# The driver holds the n-gram counts of every language, a megabyte or more each.
MAX_LANGUAGES = 512

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
CHUNK_BYTES = 1 << 15

# Added to every n-gram's relative frequency, so that n-grams not seen in training get zero weight.
SMOOTHING = 1e-5

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)
)


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _extract_features(text: bytes) -> Iterator[np.ndarray]:
    """Yield hashed n-grams of 2 to 4 bytes in chunks, after collapsing word separators to a single space."""
    data = np.frombuffer(b" " + text.translate(_LETTER_BYTES) + b" ", np.uint8)
    data = data[np.append(True, (data[1:] != SPACE) | (data[:-1] != SPACE))]
    for start in range(0, len(data), CHUNK_BYTES):
        ngrams = [
            data[start : start + CHUNK_BYTES + MAX_NGRAM_LENGTH - 1].astype(np.uint32)
        ]
        for size in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][size:])
        yield np.concatenate(
            [ngram[:CHUNK_BYTES] for ngram in ngrams[1:]]
        ) * _NGRAM_HASH_MULTIPLIER >> (32 - FEATURE_BITS)


def design_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to five, else the best of many random codes."""
    if n_languages <= 5:
        splits = np.arange(1, 2**n_languages // 2)
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    balanced_code = np.tile(
        1 - 2 * (np.arange(n_languages)[:, None] % 2),
        math.ceil(10 * math.log2(n_languages)),
    )
    codes = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(100)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` has a row per feature; `codewords` and `trust` (the decoding weights) have a row per language. All three
    have a column per bit. `profiles` has a row per language, holding a packed bitmap of features.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    profiles: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each bit's log-odds, divided by the square root of the n-gram count as n-grams overlap and repeat."""
        sums = np.zeros((len(texts), self.weights.shape[1]))
        counts = np.ones((len(texts), 1))
        for row, text in enumerate(_to_lowercase_bytes(texts)):
            for features in _extract_features(text):
                sums[row] += np.ones(len(features), np.float32) @ self.weights.take(
                    features, axis=0
                )
                counts[row] += len(features)
        return sums / np.sqrt(counts)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        return np.exp(log_softmax(-losses))

    def predict(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        """Return `lang_pred`, `score`, `ambiguous` and `has_letter` for each text."""
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            probabilities[:, 2:] = (
                self.decode(self.margins(texts)) * has_letter[:, None]
            )
        second_best, best = np.sort(probabilities)[:, -2:].T
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
                probabilities.argmax(axis=1)
            ),
            score=best,
            ambiguous=(best > 0) & (best - second_best < min_lead),
            has_letter=has_letter,
        )

    def familiarity(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return the smoothed fraction of each text's n-grams in its language's profile, or 0 without a profile."""
        coverage = np.zeros(len(texts))
        lang_indices = pc.index_in(languages, pa.array(self.languages, pa.string()))
        for lang_index in pc.unique(lang_indices).drop_null().to_pylist():
            profile = np.unpackbits(self.profiles[lang_index])
            rows = pc.indices_nonzero(pc.equal(lang_indices, lang_index))
            for row, text in zip(
                rows.to_pylist(), _to_lowercase_bytes(texts.take(rows))
            ):
                n_known = PROFILE_SHARE * PRIOR_NGRAMS
                n_total = PRIOR_NGRAMS
                for features in _extract_features(text):
                    n_known = n_known + np.count_nonzero(profile.take(features))
                    n_total = n_total + len(features)
                coverage[row] = n_known / n_total
        return coverage

    def judge(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        """Return the fields of `predict`, plus each text's `familiarity` for its predicted language."""
        predictions = pa.RecordBatch.from_struct_array(self.predict(texts, min_lead))
        coverage = self.familiarity(texts, predictions["lang_pred"]) * (
            predictions["score"].to_numpy() > 0
        )
        return predictions.append_column(
            "familiarity", pa.array(coverage)
        ).to_struct_array()


def _build_profiles(frequencies: np.ndarray) -> np.ndarray:
    """Build a bitmap per language of the most frequent features that cover `PROFILE_SHARE`, including ties."""
    profiles = np.zeros((len(frequencies), frequencies.shape[1] // 8), np.uint8)
    for profile, lang_freqs in zip(profiles, frequencies):
        descending = np.sort(lang_freqs)[::-1]
        profile[:] = np.packbits(
            lang_freqs
            >= descending[
                np.searchsorted(np.cumsum(descending, dtype=float), PROFILE_SHARE)
            ]
        )
    return profiles


def _sample_examples(labelled: DataFrame, examples_per_language: int) -> DataFrame:
    """Sample the labelled texts with the smallest hashes in each language.

    Rows are downsampled first, so that no single task has to process all rows of a large language.
    """
    sample_key = pmod(xxhash64("doc_id", "text"), 1 << 53) / (1 << 53)
    rows = labelled.select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        sample_key.alias("draw"),
    )
    rows = rows.filter(isnotnull("lang"))
    lang_counts, n_languages = stage_with_metric(
        rows.groupBy("lang").count(), "language-sizes", count("*")
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, but a model holds at most {MAX_LANGUAGES} languages"
        )
    downsampled = rows.join(lang_counts, "lang").filter(
        col("draw") * col("count") < 2 * examples_per_language + 30
    )
    examples = get_top_k_per_group(
        downsampled.filter(col("text").rlike(r"\p{L}")),
        "lang",
        ["draw"],
        examples_per_language,
    )
    return repartition_small_scan(
        stage(examples.select("lang", "text"), "language-examples"), "text"
    )


def _count_features(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(1 << FEATURE_BITS, np.int64))
    for batch in rebatch_by_text_size(batches):
        for language, text in zip(
            batch["lang"].to_pylist(), _to_lowercase_bytes(batch["text"])
        ):
            for features in _extract_features(text):
                np.add.at(counts[language], features, 1)
    for language, feature_counts in counts.items():
        seen = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "feature": seen,
                "n": feature_counts[seen],
            }
        )


def fit_language_model(
    labelled: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on at most `examples_per_language` full texts per non-null `lang`, skipping texts without letters.

    Raises `ValueError` before collecting any n-gram counts if `lang` has more than `MAX_LANGUAGES` distinct values.
    """
    examples = _sample_examples(labelled, examples_per_language)
    partial_counts = examples.mapInArrow(
        releasing(_count_features), "lang string, feature long, n long"
    )
    counts = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    frequencies = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    frequencies[
        pc.index_in(counts["lang"], languages).to_numpy(), counts["feature"].to_numpy()
    ] = counts["n"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)

    codewords = design_codewords(len(languages))
    pos_freqs, neg_freqs = (
        frequencies.T @ np.float32(mask / mask.sum(axis=0))
        for mask in (codewords > 0, codewords < 0)
    )
    weights = np.log((pos_freqs + SMOOTHING) / (neg_freqs + SMOOTHING))
    uniform_weights = np.ones(codewords.shape)
    model = LanguageModel(
        tuple(languages.to_pylist()),
        codewords,
        weights,
        uniform_weights,
        _build_profiles(frequencies),
    )
    if len(languages) < 2:
        return model

    def count_correct_bits(
        params: tuple[np.ndarray, ...], batches: Batches
    ) -> Iterator[tuple[np.ndarray]]:
        for batch in rebatch_by_text_size(batches):
            labels = np.asarray(pc.index_in(batch["lang"], languages))
            n_correct = np.zeros(codewords.shape)
            np.add.at(
                n_correct,
                labels,
                LanguageModel((), *params).margins(batch["text"]) * codewords[labels]
                > 0,
            )
            yield (n_correct,)

    n_correct = (
        sum_partitions(
            examples,
            (codewords, weights, model.trust, model.profiles),
            count_correct_bits,
        )[0]
        + 1
    )
    return replace(model, trust=n_correct / n_correct.mean(axis=1, keepdims=True))


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_lead: float
) -> Column:
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    schema = "lang_pred string, score double, ambiguous boolean, has_letter boolean"
    return make_text_udf(
        lambda texts: broadcast_model.value.predict(texts, min_lead), schema
    )(text_or_empty())


def _prediction_with_coverage_column(
    docs: DataFrame, model: LanguageModel, min_lead: float
) -> Column:
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    schema = "lang_pred string, score double, ambiguous boolean, has_letter boolean, familiarity double"
    return make_text_udf(
        lambda texts: broadcast_model.value.judge(texts, min_lead), schema
    )(text_or_empty())


def _is_unknown_language(prediction: Column, min_familiarity: float) -> Column:
    return (prediction["score"] > 0) & (prediction["familiarity"] < min_familiarity)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row: `doc_id`, `lang_pred`, its probability `score`, and `ambiguous`, which is true if
    the top two probabilities differ by less than `min_lead`. Ties are broken alphabetically.

    Predictions depend only on the text, so ids may be null or duplicated. The result is `und` with score 0 if the text
    is null or has no letters, or if the model had no training examples.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _prediction_column(docs, model, min_lead).alias("found")
    ).select("doc_id", "found.lang_pred", "found.score", "found.ambiguous")


def flag_unknown_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = MIN_MARGIN,
    min_familiarity: float = MIN_PROFILE_COVERAGE,
) -> DataFrame:
    """Return the output of `identify_languages` plus `familiarity` and `foreign` (familiarity < `min_familiarity`).

    A text in a training language has a familiarity near `PROFILE_SHARE`. A flagged text is probably in an unknown
    language, however high its score; languages closely related to a training language may go undetected. An
    undetermined text has familiarity 0 and is not flagged.
    """
    predictions = docs.select(
        "doc_id", _prediction_with_coverage_column(docs, model, min_lead).alias("found")
    )
    is_unknown = _is_unknown_language(col("found"), min_familiarity).alias("foreign")
    return predictions.select(
        "doc_id",
        "found.lang_pred",
        "found.score",
        "found.ambiguous",
        "found.familiarity",
        is_unknown,
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = MIN_MARGIN,
    min_familiarity: float | None = None,
) -> DataFrame:
    """Drop the rows whose text has no letters or whose language is ambiguous, preserving all columns.

    If `min_familiarity` is set, also drop the rows that `flag_unknown_languages` flags.
    """
    prediction = (
        _prediction_column
        if min_familiarity is None
        else _prediction_with_coverage_column
    )(docs, model, min_lead)
    is_identified = prediction["has_letter"] & ~prediction["ambiguous"]
    return docs.filter(
        is_identified
        if min_familiarity is None
        else is_identified & ~_is_unknown_language(prediction, min_familiarity)
    )
