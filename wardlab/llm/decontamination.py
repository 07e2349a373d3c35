"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word window is fingerprinted by the minimum hash of its k-grams. Identical windows select the same k-gram, so
joining documents to benchmark items on the fingerprint has no false negatives. Each candidate match is then expanded
to the full windows around its k-gram and verified word by word, which makes the result exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
)

from wardlab.llm.blocks import (
    BroadcastValue,
    as_lists,
    to_struct_array,
    make_text_udf,
    concat_ranges,
    run_offsets,
)
from wardlab.llm.columns import (
    union_positions,
    coalesce_to_empty_array,
    positions_to_runs,
)
from wardlab.llm.documents import pack_keyed_rows, select_keyed_texts, text_or_empty
from wardlab.llm.storage import stage, stage_with_metric
from wardlab.llm.text import Words, gram_hashes, window_minima

WINDOW_WORDS = 10
GRAM_WORDS = 6

# Number of 64-bit cells in the benchmark fingerprint filter, regardless of benchmark size.
FILTER_CELLS = 1 << 20

_FINGERPRINTS_SCHEMA = "array<struct<fingerprint long, width int, positions array<int>, lead int, context string>>"


@dataclass(frozen=True)
class _Filter:
    """A single-hash Bloom filter of benchmark fingerprints, stored as the non-zero cells of its bitmap."""

    cells: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame) -> "_Filter":
        table = (
            fingerprints.groupBy(
                expr(f"shiftright(fingerprint, 6) & {FILTER_CELLS - 1}").alias("cell")
            )
            .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
            .toArrow()
        )
        return cls(table["cell"].to_numpy(), table["bits"].to_numpy())

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        bitmap = np.zeros(FILTER_CELLS, np.int64)
        bitmap[self.cells] = self.bits
        return (
            bitmap[(fingerprints >> 6) & (FILTER_CELLS - 1)] >> (fingerprints & 63)
        ) & 1 == 1


def _winnow(
    words: Words,
    n_windows: dict[int, np.ndarray],
    gram_words: int,
    prefilter: Callable[[np.ndarray], np.ndarray] | None,
) -> pa.ListArray:
    """Compute the fingerprints of each text. `n_windows` maps each window width to the window count per text.

    A fingerprint's `context` holds all words of the windows around its k-gram, and `lead` is the k-gram's word offset
    within it. Contexts are deduplicated per text, with all `positions` of the k-gram listed in ascending order.
    """
    hashes = words.hashes()
    text_index_arrays = []
    fingerprint_arrays = []
    for width, counts in n_windows.items():
        gram_size = min(gram_words, width)
        kgram_hashes = gram_hashes(hashes, gram_size)
        selected = window_minima(kgram_hashes, width - gram_size + 1)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        selected = selected[run_offsets(selected)[:-1]]
        if prefilter:
            selected = selected[prefilter(kgram_hashes[selected].view(np.int64))]
        text_indices = words.owners(selected)
        first = np.maximum(selected + gram_size - width, words.offsets[text_indices])
        last = np.minimum(selected + width, words.offsets[text_indices + 1]) - 1
        spans = words.texts.spans(
            words.starts[first], words.ends[last] - words.starts[first]
        )
        context_ids = np.asarray(spans.dictionary_encode().indices)
        gram_offsets = selected - first
        order = np.lexsort((gram_offsets, context_ids, text_indices))
        bounds = run_offsets(
            text_indices[order], context_ids[order], gram_offsets[order]
        )
        distinct = order[bounds[:-1]]
        text_index_arrays.append(text_indices[distinct])
        fingerprint_arrays.append(
            to_struct_array(
                fingerprint=kgram_hashes[selected[distinct]].view(np.int64),
                width=np.full(len(distinct), width, np.int32),
                positions=as_lists(
                    (selected - words.offsets[text_indices])[order].astype(np.int32),
                    np.diff(bounds),
                ),
                lead=gram_offsets[distinct].astype(np.int32),
                context=spans.take(distinct).cast("string"),
            )
        )
    text_indices = np.concatenate(text_index_arrays)
    by_text = pa.concat_arrays(fingerprint_arrays).take(
        np.argsort(text_indices, kind="stable")
    )
    return as_lists(by_text, np.bincount(text_indices, minlength=len(words.counts)))


def _item_fingerprints(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_windows = {
            width: (words.counts == width).astype(np.int64)
            for width in range(1, window_words)
        }
        n_windows[window_words] = np.maximum(words.counts - window_words + 1, 0)
        return _winnow(words, n_windows, gram_words, None)

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    return benchmark.select(
        item_id,
        inline(
            make_text_udf(compute_fingerprints, _FINGERPRINTS_SCHEMA)(text_or_empty())
        ),
    )


def _document_fingerprints(
    docs: DataFrame, widths: list[int], gram_words: int, bloom_filter: _Filter
) -> DataFrame:
    filter_bc = BroadcastValue(docs.sparkSession, bloom_filter)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_windows = {width: np.maximum(words.counts - width + 1, 0) for width in widths}
        return to_struct_array(
            n_words=words.counts,
            fingerprints=_winnow(words, n_windows, gram_words, filter_bc.value.passes),
        )

    winnowed = make_text_udf(
        compute_fingerprints, f"n_words long, fingerprints {_FINGERPRINTS_SCHEMA}"
    )(col("text"))
    return (
        select_keyed_texts(docs)
        .withColumn("winnowed", winnowed)
        .select("doc_id", "doc_key", "winnowed.*")
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per `window` in its context, starting `reach` words before the k-gram."""
    tokenized = fingerprints.withColumn("context", split("context", " +"))
    window_expr = "struct(lead - first AS reach, array_join(slice(context, first + 1, width), ' ') AS window)"
    explode_expr = (
        f"inline(transform(sequence(0, size(context) - width), first -> {window_expr}))"
    )
    return tokenized.selectExpr("* EXCEPT (context, lead)", explode_expr)


def _extend_hits(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the matched word `positions` and `item_ids` for each document that contains a benchmark window.

    Both joins match at most one benchmark row per document row, so repeated passages on either side cause no fan-out.
    """
    join_keys = ["fingerprint", "width"]
    hits = documents.select("doc_key", inline("fingerprints")).join(
        item_windows.select(join_keys).distinct(), join_keys, "semi"
    )
    # Truncate each occurrence at the start of the next one to avoid duplicate word positions.
    positions_expr = """flatten(transform(positions, (position, place) -> sequence(
        position - reach, least(position + width, get(positions, place + 1)) - reach - 1)))"""
    return (
        _expand_to_windows(hits)
        .join(item_windows, [*join_keys, "window"])
        .groupBy("doc_key")
        .agg(
            union_positions(expr(positions_expr)).alias("positions"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be at least 1")
    windows = _expand_to_windows(
        _item_fingerprints(benchmark, window_words, gram_words)
    )
    distinct_windows = windows.groupBy("fingerprint", "width", "window").agg(
        collect_set("item_id").alias("item_ids")
    )
    item_windows, widths = stage_with_metric(
        distinct_windows, "item-windows", collect_set("width")
    )
    winnowed = _document_fingerprints(
        docs, sorted({window_words, *widths}), gram_words, _Filter.of(item_windows)
    )
    documents = stage(winnowed, "document-fingerprints")
    return documents, _extend_hits(documents, item_windows)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Flag the words in each document that are part of a matching window from `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item; a shorter item is one window, unless it has no words.
    `gram_words` only tunes the trade-off between fingerprint count and false-positive candidates.

    Returns one row per input row: `doc_id`, `n_words`, `n_hit`, `spans` (maximal zero-based `(start, end)` runs of
    matched words), `item_ids` (distinct, sorted as strings) and `contaminated`. Null text is treated as empty, and a
    null `item_id` is reported as the empty string. Rows with null or duplicate ids are each checked on their own text.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    documents, hits = _match_benchmark(docs, benchmark, window_words, gram_words)
    positions = coalesce_to_empty_array("positions")
    return documents.join(hits, "doc_key", "left").select(
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_hit"),
        positions_to_runs(positions).alias("spans"),
        coalesce_to_empty_array("item_ids").alias("item_ids"),
        isnotnull("positions").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    _, hits = _match_benchmark(docs, benchmark, window_words, gram_words)
    contaminated = stage(hits.select("doc_key"), "contaminated")
    return (
        pack_keyed_rows(docs).join(contaminated, "doc_key", "left_anti").select("row.*")
    )
