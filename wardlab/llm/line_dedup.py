"""Remove boilerplate by deduplicating runs of lines across the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    md5,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wardlab.llm.columns import (
    union_positions,
    let,
    coalesce_to_empty_array,
    positions_to_runs,
)
from wardlab.llm.documents import select_keyed_texts
from wardlab.llm.storage import stage

WHITESPACE_CHARS = " \t\r"


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _hash_line_windows(size: int) -> Column:
    """Return the 128-bit digest and line numbers of each sliding window of `size` non-blank lines."""
    numbered_lines = transform(
        _split_lines(),
        lambda line, index: struct(
            index.alias("number"), btrim(line, lit(WHITESPACE_CHARS)).alias("content")
        ),
    )

    def hash_window(window: Column) -> Column:
        digest = unhex(md5(concat_ws("\n", window["content"])))
        return struct(digest.alias("digest"), window["number"].alias("numbers"))

    def hash_sliding_windows(lines: Column) -> Column:
        starts = sequence(lit(1), F.size(lines) - size + 1)
        return when(
            F.size(lines) >= size,
            transform(starts, lambda start: hash_window(F.slice(lines, start, size))),
        )

    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""),
        hash_sliding_windows,
    )


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines of every window of `window_lines` lines that duplicates an earlier window in the corpus.

    Windows are ordered by `doc_id`, then by starting line. They overlap and are all evaluated against the original
    input. Lines are split on line feeds and trimmed before comparison; blank lines do not count towards a window and
    are never removed.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed` and `removed`, the maximal
    zero-based runs `(start, end)` of removed lines. A null or empty text has no lines. Null ids sort last, and texts
    with the same id are ordered by hash. Duplicate rows are treated as one document and get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    texts = select_keyed_texts(docs)
    windows = stage(
        texts.select("doc_key", inline(_hash_line_windows(window_lines))),
        "line-windows",
    )
    position = struct("doc_key", col("numbers")[0].alias("line"))
    duplicates = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    # Once staged, both sides reach the join through a plain shuffle, so AQE can split skewed partitions.
    removals = (
        windows.join(stage(duplicates, "repeated-windows"), "digest")
        .filter(position != col("first"))
        .groupBy("doc_key")
        .agg(union_positions(col("numbers")).alias("covered"))
    )
    removed_indices = coalesce_to_empty_array("covered")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            transform(lines, lambda _, index: index), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return texts.join(removals, "doc_key", "left").select(
        "doc_id",
        when(isnull("covered"), col("text"))
        .otherwise(let(_split_lines(), join_remaining_lines))
        .alias("text"),
        F.size(_split_lines()).cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        positions_to_runs(removed_indices).alias("removed"),
    )
